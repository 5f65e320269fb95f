"""Score streaming rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accountwatch.functions.bands import DEFAULT_BANDS, Bands
from accountwatch.models.registry import Registry
from accountwatch.models.scoring import score_accounts
from accountwatch.schema import BATCH, ID, PREDICTION_COLUMNS, REQUIRED_INPUTS
from accountwatch.streaming.feeds import build_stream_writer
from accountwatch.validation import require_columns


def start_scoring(
    scoring_batches: DataFrame,
    model: str,
    output: str,
    medium_threshold: float = DEFAULT_BANDS.medium,
    high_threshold: float = DEFAULT_BANDS.high,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming row's probability, band and action to ``predictions``, exactly once.

    The production model is loaded from the registry at ``model`` on startup; restart the query to pick up a newer one.
    """
    bands = Bands(medium_threshold, high_threshold)
    require_columns(
        scoring_batches.columns, ("row_id", BATCH, ID, *REQUIRED_INPUTS), "Scoring feed"
    )
    production_model = Registry(scoring_batches.sparkSession, model).production()
    predictions = score_accounts(scoring_batches, production_model, bands).select(
        "row_id", BATCH, *PREDICTION_COLUMNS
    )
    return (
        build_stream_writer(predictions, output, interval)
        .format("parquet")
        .start(f"{output}/predictions")
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far. Files from uncommitted micro-batches are ignored."""
    return spark.read.parquet(f"{output}/predictions")
