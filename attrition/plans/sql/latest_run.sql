-- Newest run per model name and stage; a missing time counts as oldest, ties to the larger id.
WITH runs AS (SELECT DISTINCT * FROM model_runs),
r AS (SELECT model_name, stage, model_id, registered_at,
    coalesce(performance_metrics, metrics)['f1_score'] AS f1_score,
    row_number() OVER (PARTITION BY model_name, stage ORDER BY registered_at DESC NULLS LAST, model_id DESC) AS rn
  FROM runs)
SELECT model_name, stage, model_id, registered_at, f1_score FROM r WHERE rn = 1
