-- Missing totals of customers with tenure 0 become 0.
SELECT customerID, snapshot_at, loaded_at, tenure,
  CASE WHEN parsed IS NULL AND tenure = 0 THEN 0.0 ELSE parsed END AS total_charges
FROM (SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS parsed FROM subscriber_extracts)
