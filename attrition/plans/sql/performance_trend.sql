-- Change of each metric over a model's last ten records (models with at least two).
WITH h AS (SELECT DISTINCT * FROM metric_history),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY "timestamp" DESC) AS rn
  FROM h) WHERE rn <= 10),
long AS (SELECT model_version, "timestamp", metric_name, value FROM last
  UNPIVOT INCLUDE NULLS (value FOR metric_name IN (accuracy, "precision", recall, f1_score, roc_auc))),
agg AS (SELECT model_version, metric_name, count(*)::INT AS n_points, arg_min(value, "timestamp") AS first_value,
    arg_max(value, "timestamp") AS last_value, min("timestamp") AS start_time, max("timestamp") AS end_time
  FROM long GROUP BY model_version, metric_name)
SELECT model_version, metric_name, n_points, first_value, last_value, last_value - first_value AS change,
  CASE WHEN last_value - first_value IS NULL THEN NULL WHEN last_value - first_value > 0 THEN 'increasing'
    ELSE 'decreasing' END AS direction, start_time, end_time
FROM agg WHERE n_points >= 2
