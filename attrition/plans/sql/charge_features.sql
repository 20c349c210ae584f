-- Lifetime value, average and per-tenure charges and ratios; NULL on a zero divisor.
WITH c AS (
  SELECT customerID, snapshot_at, loaded_at, tenure::DOUBLE AS t,
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m,
    CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS parsed
  FROM subscriber_extracts),
f AS (SELECT *, CASE WHEN parsed IS NULL AND t = 0 THEN 0.0 ELSE parsed END AS tot FROM c)
SELECT customerID, snapshot_at, loaded_at, t * m AS clv, tot / nullif(t + 1, 0) AS avg_monthly_charges,
  m / nullif(t + 1, 0) AS charge_per_tenure, tot / nullif(t * m + 1, 0) AS charges_ratio,
  t / nullif(m + 1, 0) AS tenure_monthly_charges_ratio
FROM f
