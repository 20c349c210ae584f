-- Run metadata with one set of metric columns.
WITH runs AS (SELECT DISTINCT * FROM model_runs),
m AS (SELECT *, coalesce(performance_metrics, metrics) AS mm FROM runs)
SELECT model_id, stage, model_name, model_type, registered_at, experiment_name,
  mm['accuracy'] AS accuracy, mm['precision'] AS "precision", mm['recall'] AS recall, mm['f1_score'] AS f1_score,
  mm['roc_auc'] AS roc_auc, len(feature_columns)::INT AS n_features,
  list_contains(feature_columns, 'customerID') AS id_in_features
FROM m
