-- Analysis types of the raw extract: text totals parsed, NaN charges as NULL.
SELECT customerID, snapshot_at, loaded_at, SeniorCitizen AS senior_citizen, tenure,
  CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS monthly_charges,
  CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS total_charges
FROM subscriber_extracts
