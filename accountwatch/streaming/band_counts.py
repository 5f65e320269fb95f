"""Streaming weekly prediction counts per risk band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accountwatch.functions.bands import DEFAULT_BANDS
from accountwatch.schema import BAND, BATCH, PROBABILITY
from accountwatch.sources.versioned import VersionedTable
from accountwatch.sources.workspace import checkpoint
from accountwatch.streaming.feeds import start_foreach_batch, state_on_disk


def start_band_counts(
    prediction_log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count and mean probability per week and band, deduplicating by prediction ID."""
    spark = prediction_log.sparkSession
    scored = prediction_log.where(f"{PROBABILITY} IS NOT NULL").select(
        "prediction_id", BATCH, PROBABILITY
    )
    grouped = scored.dropDuplicates(["prediction_id"]).groupBy(
        BATCH, DEFAULT_BANDS.of(PROBABILITY).alias(BAND)
    )
    counts = grouped.agg(
        F.expr("count(*) AS predictions"),
        F.expr(f"avg({PROBABILITY}) AS mean_probability"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _open_table(spark, output).replace(batch_id, checkpoint(batch_df).coalesce(1))

    # The deduplication state is unbounded: it holds every prediction ID ever seen.
    with state_on_disk(spark):
        return start_foreach_batch(
            counts, write_batch, output, interval, mode="complete"
        )


def read_band_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the band counts as of the latest micro-batch."""
    return _open_table(spark, output).read()


def _open_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/band_counts", [BATCH, BAND])
