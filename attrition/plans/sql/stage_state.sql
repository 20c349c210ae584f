-- Current stage per model from its events, and the rollback target of production models.
WITH e AS (SELECT DISTINCT * FROM stage_changes),
cur AS (SELECT model_id, arg_max(to_stage, (changed_at, to_stage)) AS stage, max(changed_at) AS since,
    count(*) AS changes FROM e GROUP BY model_id),
lft AS (SELECT model_id, max(changed_at) AS left_at FROM e WHERE from_stage = 'production' GROUP BY model_id),
ranked AS (SELECT model_id, row_number() OVER (ORDER BY left_at DESC, model_id DESC) AS r FROM lft)
SELECT c.model_id, c.stage, c.since, c.changes,
  CASE WHEN c.stage = 'production' THEN
    CASE WHEN c.model_id <> (SELECT model_id FROM ranked WHERE r = 1) THEN (SELECT model_id FROM ranked WHERE r = 1)
      ELSE (SELECT model_id FROM ranked WHERE r = 2) END END AS rollback_target
FROM cur c
