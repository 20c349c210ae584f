-- Exact-text frequencies of the categorical columns and the label over the cleaned table.
WITH clean AS (SELECT DISTINCT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
    MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
    StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, snapshot_at,
    loaded_at, source_file FROM subscriber_extracts)
SELECT "column", value, count(*) AS n FROM (UNPIVOT (SELECT gender, Partner, Dependents, PhoneService, MultipleLines,
  InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
  PaperlessBilling, PaymentMethod, Churn FROM clean) ON COLUMNS(*) INTO NAME "column" VALUE value)
GROUP BY "column", value
