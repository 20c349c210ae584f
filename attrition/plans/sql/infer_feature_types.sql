-- Kind of each candidate column on the cleaned baseline extract: numeric when numeric-typed with over ten values.
WITH clean AS (SELECT DISTINCT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
    MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
    StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    CASE WHEN parsed IS NULL AND tenure = 0 THEN 0.0 ELSE parsed END AS TotalCharges, snapshot_at, loaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
          THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS parsed FROM subscriber_extracts)),
base AS (SELECT * FROM clean WHERE snapshot_at = (SELECT min(snapshot_at) FROM clean)),
d AS (SELECT "column", count(DISTINCT value) AS d FROM (SELECT gender, SeniorCitizen::VARCHAR AS SeniorCitizen, Partner,
    Dependents, tenure::VARCHAR AS tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
    DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
    MonthlyCharges::VARCHAR AS MonthlyCharges, TotalCharges::VARCHAR AS TotalCharges FROM base)
  UNPIVOT (value FOR "column" IN (gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
    InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
    PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges)) GROUP BY "column"),
t("column", data_type) AS (VALUES ('gender', 'string'), ('SeniorCitizen', 'int'), ('Partner', 'string'),
  ('Dependents', 'string'), ('tenure', 'int'), ('PhoneService', 'string'), ('MultipleLines', 'string'),
  ('InternetService', 'string'), ('OnlineSecurity', 'string'), ('OnlineBackup', 'string'),
  ('DeviceProtection', 'string'), ('TechSupport', 'string'), ('StreamingTV', 'string'), ('StreamingMovies', 'string'),
  ('Contract', 'string'), ('PaperlessBilling', 'string'), ('PaymentMethod', 'string'), ('MonthlyCharges', 'double'),
  ('TotalCharges', 'double'))
SELECT t."column", t.data_type, coalesce(d.d, 0) AS "distinct",
  CASE WHEN t.data_type IN ('int', 'double') AND coalesce(d.d, 0) > 10 THEN 'numeric' ELSE 'categorical' END AS kind
FROM t LEFT JOIN d ON t."column" = d."column"
