"""Tests for derived features, renewal status, risk bands and the rule-based score against hand-computed values."""

from math import inf, nan

import pytest

from accountwatch.functions.bands import Bands
from accountwatch.functions.features import DERIVED_FEATURES, renewal_status
from accountwatch.operators.features import add_features
from accountwatch.operators.predictions import with_bands
from accountwatch.operators.rules import add_rule_label, add_rule_score
from tests.support import frame, collect_records

HIGH_RISK_ACCOUNT = {
    "account_age_months": 5,
    "monthly_spend": 1000.0,
    "contract_type": "monthly",
    "customer_segment": "SMB",
    "product_usage_score": 40.0,
    "support_ticket_count": 10,
    "avg_response_time_hours": 10.0,
    "avg_resolution_time_hours": 50.0,
    "satisfaction_score": 3.6,
    "failed_interactions": 4,
    "previous_escalations": 1,
    "renewal_due_days": 90,
    "severity_high_count": 2,
    "severity_critical_count": 2,
}


def compute_account_features(spark, account):
    (row,) = collect_records(
        add_features(frame(spark, "account_snapshots", [account])).select(
            *DERIVED_FEATURES
        )
    )
    return row


def test_derives_features_for_complete_account(spark):
    assert list(compute_account_features(spark, HIGH_RISK_ACCOUNT).values()) == [
        2.0,
        25.0,
        0.1,
        0.4,
        1.0,
        40.0,
        27.0,
        1.0,
        14.0,
    ]


def test_null_inputs_yield_zero_for_all_features_except_resolution_gap(spark):
    assert compute_account_features(spark, {}) == {
        **dict.fromkeys(DERIVED_FEATURES, 0.0),
        "response_resolution_gap": None,
    }


@pytest.mark.parametrize(
    ("change", "feature", "expected"),
    [
        ({"product_usage_score": 0.2}, "spend_per_usage_point", 1000.0),
        ({"product_usage_score": None}, "spend_per_usage_point", 0.0),
        ({"product_usage_score": -inf}, "poor_experience_flag", 0.0),
        ({"product_usage_score": 55.0}, "poor_experience_flag", 0.0),
        ({"monthly_spend": nan}, "spend_per_usage_point", 0.0),
        ({"account_age_months": 0}, "tickets_per_account_month", 10.0),
        ({"support_ticket_count": 0}, "escalation_rate", 0.0),
        ({"severity_high_count": None}, "high_severity_ticket_share", 0.2),
        ({"renewal_due_days": 91}, "renewal_support_pressure", 0.0),
        ({"avg_response_time_hours": inf}, "response_resolution_gap", None),
        ({"failed_interactions": 2**31 - 1}, "renewal_support_pressure", 2.0**31 + 9),
    ],
)
def test_feature_edge_cases(spark, change, feature, expected):
    assert (
        compute_account_features(spark, HIGH_RISK_ACCOUNT | change)[feature] == expected
    )


def test_missing_columns_are_added_with_defaults(spark):
    (row,) = collect_records(
        add_features(
            spark.sql("SELECT 6 AS support_ticket_count, string(null) AS region")
        )
    )
    assert (row["contract_type"], row["region"], row["monthly_spend"]) == (
        "unknown",
        None,
        None,
    )
    assert row["support_pressure_score"] == 6.0


def test_renewal_status_boundaries(spark):
    days_df = spark.sql("SELECT explode(array(-1, 0, 45, 46, 120, 121, null)) AS days")
    statuses = [row[0] for row in days_df.select(renewal_status("days")).collect()]
    assert statuses == [
        "overdue",
        "due_soon",
        "due_soon",
        "upcoming",
        "upcoming",
        "not_due",
        None,
    ]


def test_probability_equal_to_threshold_gets_higher_band(spark):
    predictions_df = spark.sql(
        "SELECT explode(array(0.349999D, 0.35D, 0.65D, null)) AS risk_probability"
    )
    assert [row[1:] for row in with_bands(predictions_df).collect()] == [
        ("low", "monitor normally"),
        ("medium", "proactive follow-up"),
        ("high", "urgent retention/escalation review"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("medium", "high"), [(0.7, 0.4), (0.5, 0.5), (-0.1, 0.5), (0.2, 1.1), (nan, 0.5)]
)
def test_invalid_thresholds_error_includes_both_values(medium, high):
    with pytest.raises(ValueError, match=f"{medium}.*{high}"):
        Bands(medium, high)


def test_rule_score_sums_weighted_terms_and_bonuses(spark):
    accounts_df = frame(
        spark, "account_snapshots", [HIGH_RISK_ACCOUNT, {"monthly_spend": 10.0}]
    )
    default_score, high_risk_score = (
        row["rule_score"]
        for row in collect_records(add_rule_score(accounts_df), "monthly_spend")
    )
    weighted_sum = 1.15 + 0.3 + 0.35 - 1.2 - 2.808 + 1.84 + 0.78 + 0.62 + 1.44
    bonuses = 0.8 + 0.28 + 0.62 + 0.9 + 0.95 + 0.85 + 0.88
    assert high_risk_score == pytest.approx(weighted_sum + bonuses)
    assert default_score == pytest.approx(0.24 + 0.238 - 1.8 - 2.73)


def test_scores_tied_at_cutoff_are_all_labelled_positive(spark):
    scores_df = spark.sql("SELECT explode(array(1D, 2D, 5D, 5D, 5D, 9D)) AS rule_score")
    rows = collect_records(add_rule_label(scores_df), "rule_score")
    assert [row["rule_label"] for row in rows] == [0, 0, 1, 1, 1, 1]
    assert (rows[2]["cutoff"], rows[2]["rule_probability"]) == (5.0, 0.5)
