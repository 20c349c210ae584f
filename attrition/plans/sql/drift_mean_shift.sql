-- Mean shift of the numeric columns between the earliest and the latest cleaned extract.
WITH clean AS (SELECT DISTINCT customerID, tenure::DOUBLE AS tenure,
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    CASE WHEN parsed IS NULL AND tenure = 0 THEN 0.0 ELSE parsed END AS TotalCharges, snapshot_at, loaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
          THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS parsed FROM subscriber_extracts)),
long AS (SELECT snapshot_at, "column", value FROM clean
  UNPIVOT (value FOR "column" IN (tenure, MonthlyCharges, TotalCharges))),
b AS (SELECT "column", avg(value) AS mean_baseline, stddev_samp(value) AS std_baseline FROM long
  WHERE snapshot_at = (SELECT min(snapshot_at) FROM clean) GROUP BY "column"),
c AS (SELECT "column", avg(value) AS mean_current FROM long
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM clean) GROUP BY "column"),
s AS (SELECT b."column", mean_baseline, mean_current, std_baseline,
    CASE WHEN std_baseline > 0 THEN abs(mean_current - mean_baseline) / std_baseline END AS score
  FROM b LEFT JOIN c ON b."column" = c."column")
SELECT "column", mean_baseline, mean_current, std_baseline, score, coalesce(score > 2, false) AS drifted,
  CASE WHEN NOT coalesce(score > 2, false) THEN NULL WHEN score < 3 THEN 'warning' ELSE 'critical' END AS severity
FROM s
