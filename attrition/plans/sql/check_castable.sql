-- Values of the numeric columns that do not parse as plain decimal numbers.
WITH c AS (SELECT sum((TotalCharges IS NOT NULL AND
    NOT regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))::INT) AS total_fails
  FROM subscriber_extracts),
v("column", value) AS (SELECT 'SeniorCitizen', 0 UNION ALL SELECT 'tenure', 0 UNION ALL SELECT 'MonthlyCharges', 0
  UNION ALL SELECT 'TotalCharges', coalesce((SELECT total_fails FROM c), 0))
SELECT 'castable' AS "check", "column", 'failed_casts' AS metric, value::DOUBLE AS value,
  CASE WHEN value > 0 THEN 'error' ELSE 'info' END AS severity FROM v
