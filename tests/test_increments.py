"""Tests that incremental updates for a few accounts read and write only a small fraction of a large state."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from accountwatch.jobs.current_risk import update_current_risk
from accountwatch.schema import TABLES
from accountwatch.sources.versioned import VersionedTable
from accountwatch.streaming.alerts import start_alerts
from accountwatch.streaming.confusion import start_confusion
from accountwatch.streaming.feeds import read_file_stream
from accountwatch.streaming.tickets import start_ticket_measures

NUM_ACCOUNTS = 60_000

COLUMN_EXPRESSIONS = {
    "prediction_id": "id",
    "ticket_id": "id",
    "customer_id": "'ACC-' || id",
    "batch_date": "date_add(DATE '2025-01-06', 7 * int(id div 5000))",
    "risk_probability": "0.7 + revision / 10",
    "failed_contacts": "revision",
    **dict.fromkeys(
        ["scored_at", "updated_at"],
        "make_timestamp_ntz(2025, 4, 1 + revision, 0, 0, 0)",
    ),
}


def current_risk(spark, feed, output):
    update_current_risk(spark, f"{feed}/*.parquet", output)


def alerts(spark, feed, output):
    start_alerts(
        read_file_stream(spark, feed, "prediction_log"), output
    ).awaitTermination()


def confusion(spark, feed, output):
    Path(f"{feed}-outcomes").mkdir(exist_ok=True)
    streams = read_file_stream(spark, feed, "prediction_log"), read_file_stream(
        spark, f"{feed}-outcomes", "account_outcomes"
    )
    start_confusion(*streams, output).awaitTermination()


def ticket_measures(spark, feed, output):
    start_ticket_measures(
        read_file_stream(spark, feed, "support_tickets"), output
    ).awaitTermination()


def rows_scanned(frame):
    """Return the number of Parquet rows decoded for a DataFrame after predicate pushdown skips pages."""
    frame.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    replanned_df = frame.select("*")
    replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("job", [current_risk, alerts, confusion, ticket_measures])
def test_increment_with_recent_and_late_rows_reads_and_writes_few_rows(
    spark, tmp_path, monkeypatch, configured, job
):
    configured("parquet.page.row.count.limit", "500")
    configured("spark.sql.adaptive.enabled", "true")
    schema = TABLES["support_tickets" if job is ticket_measures else "prediction_log"]
    columns = [
        f"cast({COLUMN_EXPRESSIONS.get(name, 'null')} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    ]

    def append_and_run_job(ids_df, revision):
        batch_df = ids_df.selectExpr("id", f"{revision} AS revision").selectExpr(
            *columns
        )
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/feed", mode="append")
        job(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
        return set((tmp_path / "out").rglob("*.parquet"))

    def read_before_spy(*args, **kwargs):
        state_reads.append(original_read_before(*args, **kwargs))
        return state_reads[-1]

    initial_files = append_and_run_job(spark.range(NUM_ACCOUNTS), 0)
    state_reads = []
    original_read_before = VersionedTable.read_before
    monkeypatch.setattr(VersionedTable, "read_before", read_before_spy)
    new_files = (
        append_and_run_job(spark.range(0, NUM_ACCOUNTS, NUM_ACCOUNTS - 1), 1)
        - initial_files
    )
    assert 2 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 20
    assert 0 < sum(map(rows_scanned, state_reads)) < NUM_ACCOUNTS / 20
