"""Build model inputs from help-desk tickets and contract history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.dates import is_before_day
from accountwatch.functions.features import renewal_status
from accountwatch.operators.features import null_non_finite
from accountwatch.operators.ordering import latest_per_key
from accountwatch.schema import ID

_DAYS_PER_MONTH = 30
_SEVERITIES = ("low", "medium", "high", "critical")


def _seconds_until(timestamp_column: str) -> str:
    return f"if({timestamp_column} >= opened_at, cast({timestamp_column} - opened_at AS decimal(18, 6)), 0)"


# Each ticket's contribution to its account's counters. Exact numeric types allow retraction without rounding error.
_COUNTER_EXPRS = {
    "support_ticket_count": "1",
    "responses": "if(responded_at >= opened_at, 1, 0)",
    "response_seconds": _seconds_until("responded_at"),
    "resolutions": "if(resolved_at >= opened_at, 1, 0)",
    "resolution_seconds": _seconds_until("resolved_at"),
    "ratings": "if(rating IS NULL, 0, 1)",
    "rating_points": "bigint(nvl(rating, 0))",
    "failed_interactions": "bigint(nvl(failed_contacts, 0))",
    "previous_escalations": "if(escalated, 1, 0)",
    **{
        f"severity_{level}_count": f"if(severity = '{level}', 1, 0)"
        for level in _SEVERITIES
    },
}
COUNTER_COLUMNS = tuple(_COUNTER_EXPRS)

_MEAN_EXPRS = {
    "avg_response_time_hours": "try_divide(double(response_seconds), 3600 * responses)",
    "avg_resolution_time_hours": "try_divide(double(resolution_seconds), 3600 * resolutions)",
    "satisfaction_score": "try_divide(rating_points, ratings)",
}
_COUNT_MEASURES = (
    "failed_interactions",
    "previous_escalations",
    *(f"severity_{level}_count" for level in _SEVERITIES),
)
SUPPORT_MEASURES = ("support_ticket_count", *_MEAN_EXPRS, *_COUNT_MEASURES)


def compute_version_counters(ticket_versions: DataFrame) -> DataFrame:
    """Compute each ticket version's contribution to its account's counters."""
    counter_exprs = (f"{expr} AS {name}" for name, expr in _COUNTER_EXPRS.items())
    return ticket_versions.selectExpr("ticket_id", "updated_at", ID, *counter_exprs)


def aggregate_account_counters(counters: DataFrame) -> DataFrame:
    """Sum counters per account, dropping rows with a null account id, and add the means. A mean of no values is null."""
    sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in COUNTER_COLUMNS)
    account_totals = counters.where(f"{ID} IS NOT NULL").groupBy(ID).agg(*sum_exprs)
    return account_totals.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _MEAN_EXPRS.items())
    )


def compute_support_measures(ticket_versions: DataFrame) -> DataFrame:
    """Compute the ten support measures for each account with at least one ticket.

    Only the latest version of each ticket is used. Responses and resolutions dated before ``opened_at`` are ignored.
    """
    latest_tickets = latest_per_key(ticket_versions, ["ticket_id"], ["updated_at"])
    return aggregate_account_counters(compute_version_counters(latest_tickets)).select(
        ID, *SUPPORT_MEASURES
    )


def assemble_accounts(
    contracts: DataFrame, ticket_versions: DataFrame, as_of: date
) -> DataFrame:
    """Build the 18 point-in-time inputs for each account with a contract, using only records from before ``as_of``."""
    latest_contracts = latest_per_key(
        contracts.where(is_before_day("changed_at", as_of)), [ID], ["changed_at"]
    )
    as_of_literal = f"DATE '{as_of.isoformat()}'"
    age_months = (
        f"int(floor(datediff({as_of_literal}, started_on) / {_DAYS_PER_MONTH}))"
    )
    accounts = null_non_finite(latest_contracts).selectExpr(
        ID,
        f"if({age_months} < 1, 1, {age_months}) AS account_age_months",
        "monthly_spend",
        "contract_type",
        "region",
        "customer_segment",
        "product_usage_score",
        f"datediff(renewal_on, {as_of_literal}) AS renewal_due_days",
    )
    support_measures = compute_support_measures(
        ticket_versions.where(is_before_day("updated_at", as_of))
    )
    joined = accounts.withColumn(
        "renewal_status", renewal_status("renewal_due_days")
    ).join(support_measures, ID, "left")
    return joined.fillna(0, ["support_ticket_count", *_COUNT_MEASURES])
