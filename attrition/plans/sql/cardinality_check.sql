-- Distinct exact values per categorical column, NULL counting as one value when present.
WITH cols AS (SELECT "column", value FROM subscriber_extracts UNPIVOT INCLUDE NULLS (value FOR "column" IN (
  gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
  DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, Churn))),
d AS (SELECT "column", count(DISTINCT value) + max((value IS NULL)::INT) AS n FROM cols GROUP BY "column")
SELECT 'cardinality' AS "check", "column", 'distinct_count' AS metric, n::DOUBLE AS value,
  CASE WHEN n > 50 OR ("column" = 'gender' AND n > 3) THEN 'warning' ELSE 'info' END AS severity FROM d
