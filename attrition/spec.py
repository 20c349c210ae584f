"""Column roles, vocabularies and thresholds of the churn preset.

Operators take column names as arguments; the values here are the defaults
for the subscription customer table and its monitoring logs.
"""

from __future__ import annotations

# The 21 source columns of a customer extract, in file order.
SOURCE_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]
# Load bookkeeping added by the extract loader.
LOAD_COLUMNS = ["snapshot_at", "loaded_at", "source_file"]
EXTRACT_COLUMNS = SOURCE_COLUMNS + LOAD_COLUMNS

ID = "customerID"
LABEL = "Churn"
SNAPSHOT = "snapshot_at"
LOADED = "loaded_at"
ROW_KEY = [ID, SNAPSHOT, LOADED]

# The 15 categorical features that get label codes.
CATEGORICAL_FEATURES = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]
# Categorical features plus the label, as profiled.
CATEGORICAL_COLUMNS = CATEGORICAL_FEATURES + [LABEL]
NUMERIC_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
# Features between the id and the label.
FEATURE_COLUMNS = [c for c in SOURCE_COLUMNS if c not in (ID, LABEL)]
# Candidate columns of drift tests: all but id, label and load bookkeeping.
DRIFT_CANDIDATES = FEATURE_COLUMNS

ADD_ON_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection",
                   "TechSupport", "StreamingTV", "StreamingMovies"]
PREMIUM_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport"]
STREAMING_SERVICES = ["StreamingTV", "StreamingMovies"]
SERVICE_COLUMNS = ["PhoneService", "MultipleLines", "InternetService"] + ADD_ON_SERVICES

# Label codes of the source encoder: categories in sorted order, numbered from 0.
SERVICE_CODES = {
    "PhoneService": ["No", "Yes"],
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    **{c: ["No", "No internet service", "Yes"] for c in ADD_ON_SERVICES},
    "Contract": ["Month-to-month", "One year", "Two year"],
}

# Known categories of the one-hot columns, with output column stems.
ONE_HOT_CATEGORIES = {
    "Contract": [("Month-to-month", "contract_month_to_month"),
                 ("One year", "contract_one_year"),
                 ("Two year", "contract_two_year")],
    "InternetService": [("DSL", "internet_dsl"),
                        ("Fiber optic", "internet_fiber_optic"),
                        ("No", "internet_no")],
    "PaymentMethod": [("Bank transfer (automatic)", "payment_bank_transfer"),
                      ("Credit card (automatic)", "payment_credit_card"),
                      ("Electronic check", "payment_electronic_check"),
                      ("Mailed check", "payment_mailed_check")],
}
CONTRACT_VALUES = [v for v, _ in ONE_HOT_CATEGORIES["Contract"]]

# Fixed bin edges: tenure months and monthly charges.
TENURE_EDGES = [0, 12, 24, 48, 72, 100]
CHARGE_EDGES = [0, 35, 65, 95, 200]

# Inclusive value ranges of the range check.
RANGE_BOUNDS = {"tenure": (0.0, 100.0), "MonthlyCharges": (0.0, 200.0),
                "TotalCharges": (0.0, 10000.0)}
# Columns where any missing cell is a validation error.
REQUIRED_COLUMNS = ["customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn"]
INTEGER_COLUMNS = ["SeniorCitizen", "tenure"]
# Expected Spark types of the raw extract table.
EXPECTED_TYPES = {c: "string" for c in EXTRACT_COLUMNS}
EXPECTED_TYPES.update({"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double",
                       "snapshot_at": "timestamp", "loaded_at": "timestamp"})

# Alert vocabulary.
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
ALERT_TYPES = ["DATA_DRIFT", "MODEL_DEGRADATION", "THRESHOLD_BREACH", "SYSTEM_ERROR",
               "INFRASTRUCTURE"]
# Minutes between sent alerts of one (type, source); other types use the default.
RATE_LIMIT_MINUTES = {"DATA_DRIFT": 30, "MODEL_DEGRADATION": 60, "THRESHOLD_BREACH": 15,
                      "SYSTEM_ERROR": 5}
DEFAULT_RATE_LIMIT_MINUTES = 15

METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
# Minimum metric values of the performance monitor.
MONITOR_MINIMUMS = {"accuracy": 0.80, "precision": 0.75, "recall": 0.70, "f1_score": 0.75,
                    "roc_auc": 0.80}
# Minimum metric values of the deployment quality gate.
GATE_MINIMUMS = {"accuracy": 0.75, "precision": 0.70, "recall": 0.70, "f1_score": 0.70,
                 "roc_auc": 0.80}

# Model families trained by the training job, in tie-break order.
MODEL_FAMILIES = ["logistic_regression", "random_forest", "gbt", "svm"]
