"""Ingest the labelled account snapshot."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.jobs.inputs import ensure_account_ids
from accountwatch.operators.features import null_non_finite
from accountwatch.schema import LABEL, REQUIRED_INPUTS, TABLES
from accountwatch.sources.readers import read_source
from accountwatch.sources.workspace import checkpoint
from accountwatch.sources.writers import write_table
from accountwatch.validation import check_training_data


def ingest_snapshot(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load labelled accounts from CSV files into the validated, typed table ``account_snapshots.parquet``.

    Null tokens, NaN and infinite values become null; all other values are preserved exactly. If validation
    fails, the existing table is left unchanged.
    """
    accounts = read_source(
        spark,
        source,
        "account_snapshots",
        "Snapshot",
        (*REQUIRED_INPUTS, LABEL),
        whole_counts=True,
    )
    # Parse all rows up front so a malformed value fails the job before the existing table is overwritten.
    parsed = checkpoint(
        null_non_finite(
            ensure_account_ids(accounts).selectExpr(*TABLES["account_snapshots"])
        )
    )
    check_training_data(parsed, "Snapshot")
    return write_table(parsed, output, "account_snapshots.parquet")
