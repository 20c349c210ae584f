-- Count, distinct values, most frequent value (ties to the smallest) and its frequency per column.
WITH v AS (SELECT "column", value FROM subscriber_extracts UNPIVOT INCLUDE NULLS (value FOR "column" IN (
  gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
  DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, Churn,
  customerID))),
f AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY "column", value),
t AS (SELECT "column", value, n, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS r FROM f),
cols AS (SELECT DISTINCT "column" FROM v)
SELECT c."column", coalesce((SELECT sum(n) FROM f WHERE f."column" = c."column"), 0)::BIGINT AS count,
  (SELECT count(*) FROM f WHERE f."column" = c."column") AS "unique", t.value AS top, t.n AS freq
FROM cols c LEFT JOIN t ON t."column" = c."column" AND t.r = 1
