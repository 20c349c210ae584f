-- One resolved label per customer and month: newest valid report, ties to the larger id.
WITH valid AS (
  SELECT DISTINCT outcome_id, upper(trim(customerID)) AS customer_id, period_start, reported_at,
    CASE lower(trim(outcome)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
  FROM churn_outcomes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, period_start ORDER BY reported_at DESC, outcome_id DESC) AS rn,
    count(*) OVER (PARTITION BY customer_id, period_start) AS n_reports
  FROM valid WHERE label IS NOT NULL)
SELECT customer_id, period_start, label, reported_at, n_reports FROM ranked WHERE rn = 1
