-- Count, mean, sample deviation, extremes and interpolated quartiles of the cleaned numeric columns.
WITH clean AS (SELECT DISTINCT customerID, SeniorCitizen, tenure,
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    CASE WHEN parsed IS NULL AND tenure = 0 THEN 0.0 ELSE parsed END AS TotalCharges, snapshot_at, loaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
          THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS parsed FROM subscriber_extracts)),
long AS (SELECT "column", value::DOUBLE AS value FROM (UNPIVOT (SELECT SeniorCitizen::DOUBLE AS SeniorCitizen,
    tenure::DOUBLE AS tenure, MonthlyCharges, TotalCharges FROM clean)
    ON SeniorCitizen, tenure, MonthlyCharges, TotalCharges INTO NAME "column" VALUE value))
SELECT "column", count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM long GROUP BY "column"
