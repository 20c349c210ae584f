-- Churn and lifetime value at risk per extract, contract and tenure group.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID, snapshot_at ORDER BY loaded_at DESC) AS rn
    FROM subscriber_extracts) WHERE rn = 1),
labelled AS (
  SELECT snapshot_at,
    CASE lower(trim(Contract)) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year'
      WHEN 'two year' THEN 'Two year' ELSE trim(Contract) END AS contract,
    CASE WHEN tenure > 0 AND tenure <= 12 THEN 0 WHEN tenure > 12 AND tenure <= 24 THEN 1
      WHEN tenure > 24 AND tenure <= 48 THEN 2 WHEN tenure > 48 AND tenure <= 72 THEN 3
      WHEN tenure > 72 AND tenure <= 100 THEN 4 ELSE -1 END AS tenure_group,
    CASE lower(trim(Churn)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
    tenure * (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS clv
  FROM latest)
SELECT snapshot_at, contract, tenure_group, count(*) AS customers, sum(label) AS churners,
  sum(label) / count(*) AS churn_rate, coalesce(sum(CASE WHEN label = 1 THEN clv END), 0.0) AS clv_at_risk
FROM labelled WHERE label IS NOT NULL
GROUP BY snapshot_at, contract, tenure_group
