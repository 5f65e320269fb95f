"""Incrementally maintain a table of each account's current risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.operators.ordering import latest_per_key
from accountwatch.operators.predictions import (
    PREDICTION_ORDER,
    filter_valid_predictions,
    with_bands,
)
from accountwatch.schema import BATCH, ID, PROBABILITY
from accountwatch.sources import files
from accountwatch.sources.progress import ProgressTracker
from accountwatch.sources.readers import read_source
from accountwatch.sources.versioned import VersionedTable
from accountwatch.sources.workspace import checkpoint

# Order by batch first so a late-arriving prediction for an old week never overwrites a newer week's.
_RECENCY = (BATCH, *PREDICTION_ORDER)


def current_risk_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned current risk table, which has one row per account."""
    return VersionedTable(spark, f"{output}/current_risk", [ID])


def merge_load(table: VersionedTable, load: DataFrame) -> None:
    """Upsert predictions as the table's next version. The merge is idempotent and independent of load order.

    Reads existing rows only for accounts in the load, and writes only new or more recent predictions.
    """
    latest = latest_per_key(
        filter_valid_predictions(load).select(ID, *_RECENCY, PROBABILITY),
        [ID],
        _RECENCY,
    )
    incoming = with_bands(checkpoint(latest))
    version = table.next_version()
    existing = table.read_before(version, incoming, only=incoming.select(ID))
    joined = incoming.join(
        existing.select(ID, F.struct(*_RECENCY).alias("stored")), ID, "left"
    )
    table.upsert(
        version,
        joined.where(F.isnull("stored") | (F.struct(*_RECENCY) > F.col("stored"))).drop(
            "stored"
        ),
    )


def update_current_risk(spark: SparkSession, loads: str, output: str) -> DataFrame:
    """Merge all unprocessed prediction loads matching the glob pattern ``loads`` into the current risk table.

    A load is a file or directory that is immutable once it lands. If a merge is interrupted, the previous version
    remains readable and the next run resumes from that load. Returns the updated table.
    """
    paths = [
        path for path in files.glob_paths(spark, loads) if not files.is_hidden(path)
    ]
    if not paths:
        raise FileNotFoundError(f"No load of predictions matches {loads}")
    table = current_risk_table(spark, output)
    progress = ProgressTracker(spark, table.path)
    for path in paths:
        if not progress.is_done(path, "merged"):
            merge_load(
                table, read_source(spark, path, "prediction_log", "Load of predictions")
            )
            progress.record({path: "merged"})
    return table.read()
