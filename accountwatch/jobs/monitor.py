"""Monitor the weekly batches and their predictions for drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accountwatch.jobs.inputs import read_batches, read_predictions, read_training_data
from accountwatch.operators.drift_report import (
    feature_report,
    combine_reports,
    prediction_stats,
    prediction_report,
    summarise_drift,
)
from accountwatch.operators.lookup import materialise
from accountwatch.operators.predictions import (
    band_counts,
    compute_probability_histogram,
)
from accountwatch.schema import BATCH
from accountwatch.session import run_concurrently
from accountwatch.sources.writers import write_table
from accountwatch.validation import require_rows

SUMMARY_TABLE = "monitoring_summary"


def monitor_drift(
    spark: SparkSession,
    baseline: str,
    current: str,
    predictions: str,
    output: str,
    batch_date: date | None = None,
) -> DataFrame:
    """Compare each batch in ``current`` with the labelled ``baseline``, and compute its prediction statistics.

    Writes ``drift_report`` partitioned by ``batch_date``, one summary row per batch, the probability histogram and
    the band counts. Each run overwrites all four tables, so they never mix baselines. Returns the stored report.
    """
    (accounts, label_counts), batches, banded_predictions = run_concurrently(
        spark,
        lambda: read_training_data(spark, baseline, "Drift baseline"),
        lambda: read_batches(spark, current, batch_date),
        lambda: read_predictions(spark, predictions, batch_date),
    )
    require_rows(batches, "Scoring data")

    feature_drift, stats, *_ = run_concurrently(
        spark,
        lambda: materialise(feature_report(accounts, batches)),
        lambda: materialise(prediction_stats(banded_predictions)),
        lambda: write_table(
            compute_probability_histogram(banded_predictions),
            output,
            "prediction_histogram",
        ),
        lambda: write_table(band_counts(banded_predictions), output, "band_counts"),
    )
    prediction_drift = prediction_report(stats, feature_drift)
    report, _ = run_concurrently(
        spark,
        lambda: write_table(
            combine_reports(feature_drift, prediction_drift),
            output,
            "drift_report",
            BATCH,
        ),
        lambda: write_table(
            summarise_drift(feature_drift, label_counts.rows), output, SUMMARY_TABLE
        ),
    )
    return report
