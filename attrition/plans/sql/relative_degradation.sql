-- Metric drops of more than five percent below the mean of the four previous records.
WITH h AS (SELECT DISTINCT * FROM metric_history),
long AS (SELECT model_version, "timestamp", metric_name, value FROM h
  UNPIVOT INCLUDE NULLS (value FOR metric_name IN (accuracy, "precision", recall, f1_score, roc_auc))),
b AS (SELECT *, avg(value) OVER (PARTITION BY model_version, metric_name ORDER BY "timestamp"
    ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline_value FROM long)
SELECT model_version, "timestamp", metric_name, baseline_value, value AS current_value,
  (baseline_value - value) / baseline_value AS "drop", 'PERFORMANCE_DEGRADATION' AS alert_type, 'MEDIUM' AS severity
FROM b WHERE value IS NOT NULL AND baseline_value > 0 AND (baseline_value - value) / baseline_value > 0.05
