"""Drift queries: weekly batches against the training snapshot, and predictions and events over time."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.functions.dates import week_start
from accountwatch.functions.features import DERIVED_FEATURES
from accountwatch.functions.numeric import round_fast
from accountwatch.functions.stability import category_label
from accountwatch.jobs.monitor import monitor_drift
from accountwatch.operators import drift_report, outcomes
from accountwatch.operators.category_drift import categorical_drift
from accountwatch.operators.features import add_features
from accountwatch.operators.numeric_drift import (
    bin_details,
    compare_numbers,
    estimated_bins,
    numeric_drift,
)
from accountwatch.operators.quantiles import CUTOFF_DECIMALS
from accountwatch.schema import (
    BATCH,
    CATEGORICAL_INPUTS,
    CONTINUOUS_INPUTS,
    NUMERIC_INPUTS,
)
from accountwatch.session import run_concurrently
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.workspace import new_scratch_path

_INDEX = ("psi_score", "drift_severity")


def numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric input's weekly population stability index (PSI), binned by the snapshot's deciles."""
    return numeric_drift(
        *_read_baseline_and_current(spark, data_dir), NUMERIC_INPUTS, [BATCH]
    ).select(BATCH, "feature", *_INDEX)


def numeric_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-bin counts and PSI contributions for each numeric input."""
    return bin_details(
        numeric_drift(
            *_read_baseline_and_current(spark, data_dir), NUMERIC_INPUTS, [BATCH]
        ),
        [BATCH],
    )


def approx_numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous input's weekly PSI using approximate deciles, which need fewer passes over the snapshot."""
    snapshot, batches = _read_baseline_and_current(spark, data_dir)
    drift = compare_numbers(
        snapshot, batches, estimated_bins(snapshot, CONTINUOUS_INPUTS), [BATCH]
    )
    return drift.select(BATCH, "feature", "current_rows", "edges", *_INDEX)


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical input's weekly PSI, including categories that are new or no longer present."""
    drift = categorical_drift(
        *_read_baseline_and_current(spark, data_dir), CATEGORICAL_INPUTS, [BATCH]
    )
    return drift.select(BATCH, "feature", "categories", "new_categories", *_INDEX)


def regional_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift per region, using each region's own snapshot rows as its baseline."""
    datasets = (
        df.withColumn("region", category_label("region"))
        for df in _read_baseline_and_current(spark, data_dir)
    )
    drift = numeric_drift(*datasets, NUMERIC_INPUTS, by=[BATCH], within=["region"])
    return drift.select(
        BATCH, "region", "feature", "reference_rows", "current_rows", *_INDEX
    )


def engineered_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift for the derived features, which the model uses but the input report does not cover."""
    # Round to the same precision as the bin edges so that a frequent ratio such as 1/3 matches its edge exactly.
    rounded_columns = {
        name: round_fast(name, CUTOFF_DECIMALS) for name in DERIVED_FEATURES
    }
    datasets = (
        add_features(df).withColumns(rounded_columns)
        for df in _read_baseline_and_current(spark, data_dir)
    )
    drift = numeric_drift(*datasets, DERIVED_FEATURES, [BATCH])
    return drift.select(BATCH, "feature", "reference_mean", "current_mean", *_INDEX)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise drift in one row per week: row counts, maximum PSI, drift status and flagged inputs."""
    snapshot, batches = _read_baseline_and_current(spark, data_dir)
    report, snapshot_count = run_concurrently(
        spark, lambda: drift_report.feature_report(snapshot, batches), snapshot.count
    )
    return drift_report.summarise_drift(report, snapshot_count)


def top_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten rows with the highest PSI from each week's drift report."""
    return drift_report.largest_drift(
        drift_report.feature_report(*_read_baseline_and_current(spark, data_dir))
    )


def drift_monitoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the monitoring job and return its weekly report: means, PSI, category shares and prediction distribution."""
    output = output or new_scratch_path(spark, "monitoring")
    input_paths = (
        table_path(data_dir, table)
        for table in ("account_snapshots", "scoring_batches", "prediction_log")
    )
    return monitor_drift(spark, *input_paths, output)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's predicted risk distribution with that of the first scored week."""
    return drift_report.prediction_drift(read_table(spark, data_dir, "prediction_log"))


def event_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift in an event log's values and event types, using the first week as the baseline."""
    events = (
        read_table(spark, data_dir, "events")
        .where("ts IS NOT NULL")
        .withColumn("week_start", week_start("ts"))
    )
    return drift_report.drift_from_first_period(
        events,
        "week_start",
        drift_report.MonitoredFeatures(("value",), ("event_type",)),
    )


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per week, whether each numeric input's relationship to observed outcomes has changed since training."""
    snapshot, batches = _read_baseline_and_current(spark, data_dir)
    examples = outcomes.build_labelled_examples(
        batches, read_table(spark, data_dir, "account_outcomes")
    )
    return outcomes.compute_concept_drift(snapshot, examples)


def _read_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "account_snapshots"), read_table(
        spark, data_dir, "scoring_batches"
    )
