"""Column names and schemas of the account tables."""

from collections.abc import Mapping

ID = "customer_id"
LABEL = "risk_label"
BATCH = "batch_date"
PROBABILITY = "risk_probability"
BAND = "risk_category"
ACTION = "recommended_action"

# Leading columns of every scored table.
PREDICTION_COLUMNS = (ID, PROBABILITY, BAND, ACTION)

# The 18 model inputs and their data types, in export column order.
INPUT_TYPES = {
    "account_age_months": "int",
    "monthly_spend": "double",
    "contract_type": "string",
    "region": "string",
    "customer_segment": "string",
    "product_usage_score": "double",
    "support_ticket_count": "int",
    "avg_response_time_hours": "double",
    "avg_resolution_time_hours": "double",
    "satisfaction_score": "double",
    "failed_interactions": "int",
    "previous_escalations": "int",
    "renewal_due_days": "int",
    "renewal_status": "string",
    "severity_low_count": "int",
    "severity_medium_count": "int",
    "severity_high_count": "int",
    "severity_critical_count": "int",
}
INPUTS = tuple(INPUT_TYPES)
NUMERIC_INPUTS = tuple(name for name, dtype in INPUT_TYPES.items() if dtype != "string")
COUNT_INPUTS = tuple(name for name, dtype in INPUT_TYPES.items() if dtype == "int")
CONTINUOUS_INPUTS = tuple(
    name for name, dtype in INPUT_TYPES.items() if dtype == "double"
)
CATEGORICAL_INPUTS = tuple(
    name for name, dtype in INPUT_TYPES.items() if dtype == "string"
)

# Error messages, reports and feature vectors list the numeric inputs first.
REQUIRED_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
STORED_METRICS = (*METRICS, "threshold")
_METRICS_TYPE = "struct<" + ",".join(f"{name}:double" for name in STORED_METRICS) + ">"

TABLES = {
    "account_snapshots": {ID: "string", **INPUT_TYPES, LABEL: "int"},
    "scoring_batches": {
        "row_id": "bigint",
        BATCH: "date",
        "received_at": "timestamp_ntz",
        ID: "string",
        **INPUT_TYPES,
    },
    "upload_lines": {"upload_id": "bigint", "line_no": "bigint", "line": "string"},
    "prediction_log": {
        "prediction_id": "bigint",
        BATCH: "date",
        "scored_at": "timestamp_ntz",
        ID: "string",
        PROBABILITY: "double",
    },
    "account_outcomes": {
        "outcome_id": "bigint",
        BATCH: "date",
        "recorded_at": "timestamp_ntz",
        ID: "string",
        LABEL: "int",
    },
    "holdout_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "split": "string",
        ID: "string",
        PROBABILITY: "double",
        LABEL: "int",
    },
    "support_tickets": {
        "ticket_id": "bigint",
        "updated_at": "timestamp_ntz",
        ID: "string",
        "opened_at": "timestamp_ntz",
        "responded_at": "timestamp_ntz",
        "resolved_at": "timestamp_ntz",
        "severity": "string",
        "escalated": "boolean",
        "failed_contacts": "int",
        "rating": "int",
        "note": "string",
    },
    "account_contracts": {
        ID: "string",
        "changed_at": "timestamp_ntz",
        "started_on": "date",
        "renewal_on": "date",
        "contract_type": "string",
        "region": "string",
        "customer_segment": "string",
        "monthly_spend": "double",
        "product_usage_score": "double",
    },
    "model_registry": {
        "model_version": "bigint",
        "model_name": "string",
        "model_type": "string",
        "promoted_at": "timestamp_ntz",
        "intercept": "double",
        "validation_metrics": _METRICS_TYPE,
        "test_metrics": _METRICS_TYPE,
    },
    "model_terms": {
        "model_version": "bigint",
        "term_no": "int",
        "feature": "string",
        "category": "string",
        "fill": "double",
        "center": "double",
        "scale": "double",
        "weight": "double",
    },
    "model_trees": {
        "model_version": "bigint",
        "tree_no": "int",
        "node_no": "int",
        "term_no": "int",
        "cut": "double",
        "left_node": "int",
        "right_node": "int",
        "leaf_value": "double",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers from column names and data types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
