-- Best run of each experiment by F1, with its accuracy and the experiment's run count.
WITH runs AS (SELECT DISTINCT * FROM model_runs),
m AS (SELECT experiment_name, model_id, stage, registered_at, coalesce(performance_metrics, metrics) AS mm FROM runs),
r AS (SELECT *, mm['f1_score'] AS f1, mm['accuracy'] AS acc, count(*) OVER (PARTITION BY experiment_name) AS runs,
    row_number() OVER (PARTITION BY experiment_name ORDER BY (mm['f1_score'] IS NULL), mm['f1_score'] DESC,
      registered_at DESC NULLS LAST, model_id DESC, stage DESC) AS rn FROM m)
SELECT experiment_name, runs, CASE WHEN f1 IS NOT NULL THEN model_id END AS best_model_id, f1 AS best_value,
  CASE WHEN f1 IS NOT NULL THEN acc END AS accuracy
FROM r WHERE rn = 1
