-- Pearson correlation of every ordered pair of numeric columns over pairwise-complete rows.
WITH clean AS (SELECT DISTINCT customerID, snapshot_at, loaded_at, SeniorCitizen::DOUBLE AS SeniorCitizen,
    tenure::DOUBLE AS tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    CASE WHEN parsed IS NULL AND tenure = 0 THEN 0.0 ELSE parsed END AS TotalCharges
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
          THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS parsed FROM subscriber_extracts)),
long AS (SELECT customerID, snapshot_at, loaded_at, "column", value FROM clean
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (SeniorCitizen, tenure, MonthlyCharges, TotalCharges))),
pairs AS (SELECT a."column" AS column_a, b."column" AS column_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.customerID = b.customerID AND a.snapshot_at = b.snapshot_at
    AND a.loaded_at = b.loaded_at)
SELECT column_a, column_b,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
    AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0
    THEN CASE WHEN column_a = column_b THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(y, x))) END END AS r,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n
FROM pairs GROUP BY column_a, column_b
