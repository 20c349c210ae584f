-- Staging runs ranked by F1 within their type, and types ranked by their best F1.
WITH runs AS (SELECT DISTINCT * FROM model_runs),
s AS (SELECT model_type, model_id, coalesce(coalesce(performance_metrics, metrics)['f1_score'], 0.0) AS score
      FROM runs WHERE stage = 'staging'),
fam AS (SELECT model_type, row_number() OVER (ORDER BY max(score) DESC, model_type)::INT AS family_rank
        FROM s GROUP BY model_type)
SELECT s.model_type, s.model_id, s.score,
  row_number() OVER (PARTITION BY s.model_type ORDER BY s.score DESC, s.model_id)::INT AS type_rank, fam.family_rank
FROM s JOIN fam ON s.model_type = fam.model_type
