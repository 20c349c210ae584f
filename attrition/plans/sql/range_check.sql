-- Share of numbers outside their inclusive ranges.
WITH x AS (SELECT tenure::DOUBLE AS tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS monthly,
    CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS total FROM subscriber_extracts),
c AS (SELECT count(*) AS n, sum((tenure < 0 OR tenure > 100)::INT) AS t, sum((monthly < 0 OR monthly > 200)::INT) AS m,
    sum((total < 0 OR total > 10000)::INT) AS tc FROM x),
v("column", k) AS (SELECT 'tenure', coalesce(t, 0) FROM c UNION ALL SELECT 'MonthlyCharges', coalesce(m, 0) FROM c
  UNION ALL SELECT 'TotalCharges', coalesce(tc, 0) FROM c),
p AS (SELECT "column", k, CASE WHEN (SELECT n FROM c) > 0 THEN 100.0 * k / (SELECT n FROM c) ELSE 0 END AS pct FROM v)
SELECT 'range' AS "check", "column", 'out_of_range_count' AS metric, k::DOUBLE AS value,
  CASE WHEN pct > 5 THEN 'error' WHEN k > 0 THEN 'warning' ELSE 'info' END AS severity FROM p
UNION ALL
SELECT 'range', "column", 'out_of_range_percent', pct,
  CASE WHEN pct > 5 THEN 'error' WHEN k > 0 THEN 'warning' ELSE 'info' END FROM p
