-- Category codes fitted on the earliest extract: rank of the exact text, NULL as 'nan'.
WITH base AS (SELECT * FROM subscriber_extracts WHERE snapshot_at = (SELECT min(snapshot_at) FROM subscriber_extracts)),
v AS (SELECT DISTINCT "column", coalesce(value, 'nan') AS value FROM base UNPIVOT INCLUDE NULLS (value FOR "column" IN (
  gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
  DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod)))
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE C) - 1)::INT AS code FROM v
