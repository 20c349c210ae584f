-- Positive-label share among known labels with imbalance flags.
WITH y AS (SELECT CASE lower(trim(Churn)) WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS v FROM subscriber_extracts),
r AS (SELECT avg(v) AS rate FROM y)
SELECT 'balance' AS "check", 'Churn' AS "column", 'churn_rate' AS metric, rate AS value,
  CASE WHEN rate IS NULL THEN 'info' WHEN rate < 0.1 OR rate > 0.9 THEN 'warning' ELSE 'info' END AS severity FROM r
UNION ALL
SELECT 'balance', 'Churn', 'severe_imbalance', CASE WHEN rate < 0.05 OR rate > 0.95
    THEN 1.0 ELSE 0.0 END,
  CASE WHEN rate IS NULL THEN 'info' WHEN rate < 0.1 OR rate > 0.9 THEN 'warning' ELSE 'info' END FROM r
