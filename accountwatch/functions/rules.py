"""The fixed, rule-based risk score: a baseline that needs no trained model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwatch.functions.literals import sql_double

# Imputation values for missing features. Counts default to 0.
DEFAULT_VALUES = {
    "avg_response_time_hours": 8.0,
    "avg_resolution_time_hours": 34.0,
    "product_usage_score": 60.0,
    "satisfaction_score": 3.5,
}

# Linear weight for each feature.
_WEIGHTS = {
    "support_ticket_count": 0.115,
    "avg_response_time_hours": 0.03,
    "avg_resolution_time_hours": 0.007,
    "product_usage_score": -0.03,
    "satisfaction_score": -0.78,
    "failed_interactions": 0.46,
    "previous_escalations": 0.78,
    "severity_high_count": 0.31,
    "severity_critical_count": 0.72,
}

# Score adjustment for each condition an account meets. Features in braces use their default value when null.
_ADJUSTMENTS = {
    "contract_type = 'monthly'": 0.8,
    "contract_type = 'multi_year'": -0.45,
    "customer_segment = 'SMB'": 0.28,
    "customer_segment = 'Strategic'": -0.18,
    "renewal_due_days < 0": 1.28,
    "renewal_due_days BETWEEN 0 AND 45": 0.82,
    "account_age_months < 6": 0.62,
    "monthly_spend > {high_spend} AND {product_usage_score} < 45": 0.9,
    "support_ticket_count >= 9 AND {satisfaction_score} <= 3.6D": 0.95,
    "failed_interactions >= 4 AND previous_escalations >= 1": 0.85,
    "severity_critical_count >= 2 OR severity_high_count >= 5": 0.88,
}


def rule_score(high_spend: float | None) -> Column:
    """Compute the unrounded score. Spend above ``high_spend`` counts as high; None disables the high-spend rule."""
    imputed = {
        name: f"coalesce({name}, {sql_double(DEFAULT_VALUES.get(name, 0))})"
        for name in _WEIGHTS
    }
    spend_threshold = "null" if high_spend is None else sql_double(high_spend)
    weighted_terms = [
        f"{sql_double(weight)} * {imputed[name]}" for name, weight in _WEIGHTS.items()
    ]
    adjustment_terms = [
        f"if({condition.format(high_spend=spend_threshold, **imputed)}, {sql_double(points)}, 0D)"
        for condition, points in _ADJUSTMENTS.items()
    ]
    return F.expr(" + ".join(weighted_terms + adjustment_terms))
