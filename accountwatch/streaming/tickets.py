"""Streaming support metrics computed from ticket versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accountwatch.operators.tickets import (
    SUPPORT_MEASURES,
    COUNTER_COLUMNS,
    aggregate_account_counters,
    compute_version_counters,
)
from accountwatch.schema import ID
from accountwatch.sources.versioned import VersionedTable
from accountwatch.sources.workspace import checkpoint
from accountwatch.streaming.feeds import start_foreach_batch, make_upsert_handler


def start_ticket_measures(
    support_tickets: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each account's support metrics as ticket versions arrive, possibly out of order.

    A newer version retracts the previous version's contribution, even if it belonged to another account. Only these
    deltas are applied, so accounts with many tickets never need to be fully re-aggregated.
    """
    spark = support_tickets.sparkSession
    tickets = VersionedTable(
        spark, f"{output}/tickets", ["ticket_id"], place="ticket_id"
    )
    metrics_table = _open_table(spark, output)

    def update_metrics(merged_df: DataFrame, batch_id: int) -> None:
        changed_df = merged_df.where("NOT (ticket <=> ticket_before)")
        signed_df = changed_df.selectExpr(
            "stack(2, 1, ticket, -1, ticket_before) AS (sign, ticket)"
        )
        delta_exprs = (
            f"if(sign = 1, ticket.{name}, -ticket.{name}) AS {name}"
            for name in COUNTER_COLUMNS
        )
        deltas = checkpoint(
            aggregate_account_counters(
                signed_df.selectExpr(f"ticket.{ID}", *delta_exprs)
            )
        )
        existing_df = metrics_table.read_before(
            batch_id, deltas, only=deltas.select(ID)
        )
        metrics_table.upsert(
            batch_id,
            aggregate_account_counters(existing_df.unionByName(deltas)).to(
                deltas.schema
            ),
        )

    ticket = F.struct("updated_at", ID, *COUNTER_COLUMNS).alias("ticket")
    versions = compute_version_counters(support_tickets).select("ticket_id", ticket)
    return start_foreach_batch(
        versions,
        make_upsert_handler(tickets, ["ticket_id"], update_metrics),
        output,
        interval,
    )


def read_ticket_measures(spark: SparkSession, output: str) -> DataFrame:
    """Read the support metrics for accounts with at least one ticket."""
    return (
        _open_table(spark, output)
        .read()
        .where("support_ticket_count > 0")
        .select(ID, *SUPPORT_MEASURES)
    )


def _open_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/measures", [ID])
