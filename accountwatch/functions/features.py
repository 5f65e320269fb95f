"""Expressions for the nine derived account risk features and the renewal status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwatch.schema import NUMERIC_INPUTS


def _zero_if_null(column: str) -> str:
    return f"coalesce(double({column}), 0D)"


def _at_least_one(column: str) -> str:
    """Clip the column to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    return f"if({column} < 1, 1, {column})"


def _null_on_overflow(value: str) -> str:
    return f"if(abs({value}) < double('inf'), {value}, null)"


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _per_ticket(numerator: str) -> str:
    """Divide by the ticket count. Uploads may have fractional counts, so unlike the other ratios this can overflow."""
    return f"coalesce({_null_on_overflow(f'try_divide({numerator}, support_ticket_count)')}, 0D)"


_TICKETS = _zero_if_null("support_ticket_count")
_FAILED = _zero_if_null("failed_interactions")
_SEVERE = f"({_zero_if_null('severity_high_count')} + {_zero_if_null('severity_critical_count')})"
_RENEWAL_NEAR = "renewal_due_days <= 90"

_FORMULAS = {
    "tickets_per_account_month": _ratio(
        "support_ticket_count", _at_least_one("account_age_months")
    ),
    "spend_per_usage_point": _ratio(
        "monthly_spend", _at_least_one("product_usage_score")
    ),
    "escalation_rate": _per_ticket("previous_escalations"),
    "high_severity_ticket_share": _per_ticket(_SEVERE),
    "renewal_window_flag": f"if({_RENEWAL_NEAR}, 1D, 0D)",
    "response_resolution_gap": _null_on_overflow(
        "double(avg_resolution_time_hours) - avg_response_time_hours"
    ),
    "support_pressure_score": f"{_TICKETS} + 2 * {_FAILED} + 3 * {_zero_if_null('previous_escalations')} + 1.5D * {_SEVERE}",
    "poor_experience_flag": "if(satisfaction_score <= 3.6D AND product_usage_score < 55, 1D, 0D)",
    "renewal_support_pressure": f"if({_RENEWAL_NEAR}, {_TICKETS} + {_FAILED}, 0D)",
}

DERIVED_FEATURES = tuple(_FORMULAS)
NUMERIC_FEATURES = NUMERIC_INPUTS + DERIVED_FEATURES


def derived_features() -> dict[str, Column]:
    """Return the derived feature expressions by name. Missing numeric inputs must already be null.

    Ratios are 0 if either operand is null or the denominator is 0, and sums treat null terms as 0. Only
    ``response_resolution_gap`` can be null.
    """
    return {name: F.expr(formula) for name, formula in _FORMULAS.items()}


def renewal_status(days: str) -> Column:
    """Bucket the days until renewal into a status. Null input returns null."""
    return F.expr(f"""CASE WHEN {days} < 0 THEN 'overdue'
                 WHEN {days} <= 45 THEN 'due_soon'
                 WHEN {days} <= 120 THEN 'upcoming'
                 WHEN {days} > 120 THEN 'not_due' END""")
