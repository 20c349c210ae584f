-- Each logged prediction with the resolved outcome of its customer and month.
WITH valid AS (
  SELECT DISTINCT outcome_id, upper(trim(customerID)) AS customer_id, period_start, reported_at,
    CASE lower(trim(outcome)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
  FROM churn_outcomes),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, period_start
      ORDER BY reported_at DESC, outcome_id DESC) AS rn FROM valid WHERE label IS NOT NULL) WHERE rn = 1),
preds AS (SELECT DISTINCT * FROM prediction_log)
SELECT p.prediction_id, upper(trim(p.customerID)) AS customer_id, p.model_id, p.scored_at, l.label, p.prediction,
  p.probability_class_1 AS score
FROM preds p JOIN latest l
  ON upper(trim(p.customerID)) = l.customer_id AND date_trunc('month', p.scored_at) = l.period_start
