-- Right-closed tenure bins with the lowest edge included; NULL outside.
SELECT customerID, snapshot_at, loaded_at,
  CASE WHEN tenure >= 0 AND tenure <= 12 THEN 0 WHEN tenure > 12 AND tenure <= 24 THEN 1
    WHEN tenure > 24 AND tenure <= 48 THEN 2 WHEN tenure > 48 AND tenure <= 72 THEN 3
    WHEN tenure > 72 AND tenure <= 100 THEN 4 END AS tenure_bin
FROM subscriber_extracts
