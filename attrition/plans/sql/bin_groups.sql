-- Fixed right-closed tenure and charge groups; lowest edge excluded; -1 otherwise.
SELECT customerID, snapshot_at, loaded_at,
  CASE WHEN tenure > 0 AND tenure <= 12 THEN 0 WHEN tenure > 12 AND tenure <= 24 THEN 1
    WHEN tenure > 24 AND tenure <= 48 THEN 2 WHEN tenure > 48 AND tenure <= 72 THEN 3
    WHEN tenure > 72 AND tenure <= 100 THEN 4 ELSE -1 END AS tenure_group,
  CASE WHEN isnan(MonthlyCharges) THEN -1 WHEN MonthlyCharges > 0 AND MonthlyCharges <= 35 THEN 0
    WHEN MonthlyCharges > 35 AND MonthlyCharges <= 65 THEN 1 WHEN MonthlyCharges > 65 AND MonthlyCharges <= 95 THEN 2
    WHEN MonthlyCharges > 95 AND MonthlyCharges <= 200 THEN 3 ELSE -1 END AS charge_group
FROM subscriber_extracts
