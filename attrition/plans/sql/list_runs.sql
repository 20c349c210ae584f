-- Every run ordered by registration time (missing times last), with metric columns.
WITH runs AS (SELECT DISTINCT * FROM model_runs),
m AS (SELECT *, coalesce(performance_metrics, metrics) AS mm FROM runs)
SELECT row_number() OVER (ORDER BY registered_at ASC NULLS LAST, model_id, stage)::INT AS position, model_id, stage,
  model_name, model_type, registered_at, mm['accuracy'] AS accuracy, mm['f1_score'] AS f1_score,
  mm['roc_auc'] AS roc_auc
FROM m
