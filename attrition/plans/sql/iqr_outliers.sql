-- Percent of values strictly outside the 1.5 IQR fences of interpolated quartiles.
WITH x AS (SELECT "column", value FROM (SELECT tenure::DOUBLE AS tenure,
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS TotalCharges FROM subscriber_extracts)
  UNPIVOT (value FOR "column" IN (tenure, MonthlyCharges, TotalCharges)) WHERE value IS NOT NULL),
q AS (SELECT "column", quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, count(*) AS n
  FROM x GROUP BY "column"),
o AS (SELECT q."column", q.n, sum((x.value < p25 - 1.5 * (p75 - p25) OR x.value > p75 + 1.5 * (p75 - p25))::INT) AS k
  FROM q JOIN x ON q."column" = x."column" GROUP BY q."column", q.n)
SELECT 'outliers' AS "check", "column", 'outlier_percent' AS metric,
  CASE WHEN n > 0 THEN 100.0 * k / n ELSE 0.0 END AS value,
  CASE WHEN (CASE WHEN n > 0 THEN 100.0 * k / n ELSE 0.0 END) > 10 THEN 'warning' ELSE 'info' END AS severity FROM o
