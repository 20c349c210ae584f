-- Actual by predicted counts per serving model, all four cells.
WITH valid AS (
  SELECT DISTINCT outcome_id, upper(trim(customerID)) AS customer_id, period_start, reported_at,
    CASE lower(trim(outcome)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM churn_outcomes),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, period_start
    ORDER BY reported_at DESC, outcome_id DESC) AS rn FROM valid WHERE label IS NOT NULL) WHERE rn = 1),
scored AS (SELECT p.model_id, l.label, p.prediction FROM (SELECT DISTINCT * FROM prediction_log) p
  JOIN latest l ON upper(trim(p.customerID)) = l.customer_id AND date_trunc('month', p.scored_at) = l.period_start),
grid AS (SELECT m.model_id, a.actual, b.predicted FROM (SELECT DISTINCT model_id FROM scored) m,
  (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT g.model_id, g.actual, g.predicted, count(s.model_id) AS n
FROM grid g LEFT JOIN scored s ON s.model_id = g.model_id AND s.label = g.actual AND s.prediction = g.predicted
GROUP BY g.model_id, g.actual, g.predicted
