-- Exact AUC per serving model from counts per distinct score, ties counting one half.
WITH valid AS (
  SELECT DISTINCT outcome_id, upper(trim(customerID)) AS customer_id, period_start, reported_at,
    CASE lower(trim(outcome)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM churn_outcomes),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, period_start
    ORDER BY reported_at DESC, outcome_id DESC) AS rn FROM valid WHERE label IS NOT NULL) WHERE rn = 1),
scored AS (SELECT p.model_id, l.label, p.probability_class_1 AS score FROM (SELECT DISTINCT * FROM prediction_log) p
  JOIN latest l ON upper(trim(p.customerID)) = l.customer_id AND date_trunc('month', p.scored_at) = l.period_start
  WHERE p.probability_class_1 IS NOT NULL),
counts AS (SELECT model_id, score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY model_id, score),
run AS (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY score ROWS UNBOUNDED PRECEDING) - neg AS below
  FROM counts)
SELECT model_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM run GROUP BY model_id
