-- Runs to clean up: non-production runs beyond each name's newest five, production runs beyond the newest.
WITH runs AS (SELECT DISTINCT * FROM model_runs),
o AS (SELECT model_id, stage, model_name, registered_at, stage = 'production' AS prod,
    row_number() OVER (PARTITION BY model_name, stage = 'production'
      ORDER BY registered_at DESC NULLS LAST, model_id DESC) AS r FROM runs)
SELECT model_id, stage, model_name, registered_at, 'keep_last_5' AS rule FROM o WHERE NOT prod AND r > 5
UNION ALL
SELECT model_id, stage, model_name, registered_at, 'one_production' AS rule FROM o WHERE prod AND r > 1
