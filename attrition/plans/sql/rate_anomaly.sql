-- Days whose predicted churn rate strays more than ten points from 25 percent.
WITH s AS (SELECT model_id, date_trunc('day', scored_at) AS day,
    sum((prediction = 1)::INT) / count(*) AS positive_rate FROM (SELECT DISTINCT * FROM prediction_log)
  GROUP BY model_id, date_trunc('day', scored_at))
SELECT model_id, day, positive_rate, abs(positive_rate - 0.25) AS deviation, abs(positive_rate - 0.25) > 0.1 AS alert,
  CASE WHEN abs(positive_rate - 0.25) <= 0.1 THEN NULL WHEN abs(positive_rate - 0.25) < 0.2 THEN 'warning'
    ELSE 'critical' END AS severity
FROM s
