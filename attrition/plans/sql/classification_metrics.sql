-- Accuracy, support-weighted precision / recall / F1 and exact AUC per serving model.
WITH valid AS (
  SELECT DISTINCT outcome_id, upper(trim(customerID)) AS customer_id, period_start, reported_at,
    CASE lower(trim(outcome)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM churn_outcomes),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, period_start
    ORDER BY reported_at DESC, outcome_id DESC) AS rn FROM valid WHERE label IS NOT NULL) WHERE rn = 1),
scored AS (SELECT p.model_id, l.label, p.prediction, p.probability_class_1 AS score
  FROM (SELECT DISTINCT * FROM prediction_log) p
  JOIN latest l ON upper(trim(p.customerID)) = l.customer_id AND date_trunc('month', p.scored_at) = l.period_start),
c AS (SELECT model_id, count(*) AS n,
    sum((label = 0 AND prediction = 0)::INT) AS c00, sum((label = 0 AND prediction = 1)::INT) AS c01,
    sum((label = 1 AND prediction = 0)::INT) AS c10, sum((label = 1 AND prediction = 1)::INT) AS c11
  FROM scored GROUP BY model_id),
k AS (SELECT *,
    CASE WHEN c00 + c10 > 0 THEN c00 / (c00 + c10) ELSE 0 END AS p0,
    CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) ELSE 0 END AS r0,
    CASE WHEN c11 + c01 > 0 THEN c11 / (c11 + c01) ELSE 0 END AS p1,
    CASE WHEN c11 + c10 > 0 THEN c11 / (c11 + c10) ELSE 0 END AS r1,
    c00 + c01 AS s0, c10 + c11 AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
    CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM k),
counts AS (SELECT model_id, score, sum(label) AS pos, sum(1 - label) AS neg FROM scored
  WHERE score IS NOT NULL GROUP BY model_id, score),
run AS (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY score ROWS UNBOUNDED PRECEDING) - neg AS below
  FROM counts),
auc AS (SELECT model_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM run GROUP BY model_id)
SELECT f.model_id, n, (c00 + c11) / n AS accuracy, (p0 * s0 + p1 * s1) / (s0 + s1) AS "precision",
  (r0 * s0 + r1 * s1) / (s0 + s1) AS recall, (f0 * s0 + f1 * s1) / (s0 + s1) AS f1_score, auc.roc_auc
FROM f LEFT JOIN auc ON f.model_id = auc.model_id
