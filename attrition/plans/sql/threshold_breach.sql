-- Performance records with a metric strictly below its monitoring minimum.
WITH h AS (SELECT DISTINCT * FROM metric_history),
m(metric_name, threshold_value) AS (VALUES ('accuracy', 0.80), ('precision', 0.75), ('recall', 0.70),
  ('f1_score', 0.75), ('roc_auc', 0.80)),
long AS (UNPIVOT h ON accuracy, "precision", recall, f1_score, roc_auc INTO NAME metric_name VALUE current_value)
SELECT model_version, "timestamp", long.metric_name, current_value, m.threshold_value::DOUBLE AS threshold_value,
  'THRESHOLD_BREACH' AS alert_type, 'HIGH' AS severity
FROM long JOIN m ON long.metric_name = m.metric_name WHERE current_value < m.threshold_value
