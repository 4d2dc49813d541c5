"""Feature column groups and input table schemas."""

CUSTOMER_COLUMNS = {
    "customer_id": "string",
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}

FEATURES = tuple(
    name for name in CUSTOMER_COLUMNS if name not in ("customer_id", "churn")
)
NUMERIC_FEATURES = ("tenure", "monthly_charges", "total_charges")
BINARY_FEATURES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)
NOMINAL_FEATURES = tuple(
    name for name in CATEGORICAL_FEATURES if name not in BINARY_FEATURES
)

TEST_METRICS = (
    "test_roc_auc",
    "test_f1_macro",
    "test_f1_churn",
    "test_precision",
    "test_recall",
    "test_accuracy",
)

TABLE_SCHEMAS = {
    "subscribers": CUSTOMER_COLUMNS,
    "weekly_feed": {
        "record_id": "bigint",
        "observed_at": "timestamp",
        "received_at": "timestamp",
        **CUSTOMER_COLUMNS,
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "api_requests": {
        "request_id": "bigint",
        "customer_id": "string",
        "endpoint": "string",
        "budget": "string",
        "question": "string",
        "requested_at": "timestamp",
        "logged_at": "timestamp",
    },
    "chat_questions": {
        "request_id": "bigint",
        "asked_at": "timestamp",
        "question": "string",
    },
    "question_phrases": {"phrase_id": "bigint", "phrase": "string", "topic": "string"},
    "score_log": {
        "score_id": "bigint",
        "customer_id": "string",
        "model_version": "bigint",
        "scored_at": "timestamp",
        "prediction": "double",
    },
    "candidate_scores": {
        "customer_id": "string",
        "model_name": "string",
        "repeat_no": "int",
        "data_split": "string",
        "y_true": "int",
        "y_proba": "double",
    },
    "benchmark_runs": {
        "run_id": "string",
        "experiment_id": "bigint",
        "repeat_no": "int",
        "feature_set": "string",
        "model_name": "string",
        "n_features": "int",
        **dict.fromkeys(TEST_METRICS, "double"),
        "oof_threshold": "double",
    },
    "retention_policies": {
        "policy_id": "string",
        "list_order": "int",
        "policy_name": "string",
        "cost_type": "string",
        "cost_value": "double",
        "cost_months": "int",
        "fixed_cost": "double",
        "retention_boost": "double",
        "target_segments": "array<string>",
        "min_tenure": "int",
        "max_tenure": "int",
    },
    "policy_files": {"file_id": "bigint", "json_text": "string"},
    "model_registry": {
        "model_version": "bigint",
        "stage": "string",
        "run_id": "string",
        "registered_at": "timestamp",
    },
    "model_trees": {
        "model_version": "bigint",
        "tree_no": "int",
        "node_no": "int",
        "node_kind": "string",
        "feature": "string",
        "threshold": "double",
        "match_text": "string",
        "leaf_value": "double",
        "cover": "bigint",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
