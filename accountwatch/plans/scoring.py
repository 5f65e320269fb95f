"""Score batches and uploads with registered models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accountwatch.jobs import dashboard, review, rollback, score
from accountwatch.models import explanation, scoring
from accountwatch.models.model import TREE_KINDS
from accountwatch.models.registry import VERSION, Registry
from accountwatch.operators.uploads import UPLOAD_ID
from accountwatch.schema import BATCH, ID, PREDICTION_COLUMNS, PROBABILITY
from accountwatch.session import run_concurrently
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.workspace import new_scratch_path


def weekly_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every batch row with the production model, adding its probability, band and recommended action."""
    output = output or new_scratch_path(spark, "scoring")
    return score.score_batches(
        spark, table_path(data_dir, "scoring_batches"), output, data_dir
    )


def upload_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the valid rows of every uploaded file that has the required columns."""
    output = output or new_scratch_path(spark, "uploads")
    predictions_df = score.score_uploads(
        spark, table_path(data_dir, "upload_lines"), output, data_dir
    )
    return predictions_df.select(UPLOAD_ID, "line_no", *PREDICTION_COLUMNS)


def upload_review_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 25 highest-risk rows per uploaded file, with all their columns and file-level KPIs."""
    output = output or new_scratch_path(spark, "review")
    return review.review_uploads(
        spark, table_path(data_dir, "upload_lines"), output, data_dir
    )


def model_rollback_job(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 2, 17),
    output: str | None = None,
) -> DataFrame:
    """Roll back a registry copy to the previous model, rescore from ``since`` onward and return all predictions."""
    output = output or new_scratch_path(spark, "rollback")
    source_registry = Registry(spark, data_dir)
    batches_path = table_path(data_dir, "scoring_batches")
    versions = source_registry.versions()
    if len(versions) < 2:
        raise ValueError(f"There is no earlier model in {data_dir} to roll back to")
    registry_copy, _ = run_concurrently(
        spark,
        lambda: source_registry.copy_to(f"{output}/registry"),
        lambda: score.score_batches(spark, batches_path, output, data_dir),
    )
    predictions_df = rollback.roll_back_model(
        spark, registry_copy.folder, batches_path, output, versions[-2], since
    )
    return predictions_df.select(
        "row_id", BATCH, ID, VERSION, *PREDICTION_COLUMNS[1:], rollback.PREVIOUS_BAND
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard and return weekly scoring KPIs, drift flags and production model metrics."""
    output = output or new_scratch_path(spark, "dashboard")
    batches_path, snapshot_path = (
        table_path(data_dir, table)
        for table in ("scoring_batches", "account_snapshots")
    )
    return dashboard.refresh_dashboard(
        spark, batches_path, data_dir, output, snapshot_path
    )


def tree_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every batch row with each registered random forest and gradient-boosted model."""
    models = {
        model.version: model for model in Registry(spark, data_dir).models(TREE_KINDS)
    }
    scored_df = scoring.score_with_models(
        read_table(spark, data_dir, "scoring_batches"), models, "version"
    )
    return scored_df.selectExpr(
        "row_id", "bigint(version) AS model_version", PROBABILITY
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production model's risk bands with those of every other registered model."""
    registry = Registry(spark, data_dir)
    production_model, models = run_concurrently(
        spark, registry.production, registry.models
    )
    challengers = [
        model for model in models if model.version != production_model.version
    ]
    return scoring.band_disagreement(
        read_table(spark, data_dir, "scoring_batches"), production_model, challengers
    )


def whatif_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count band transitions under a stress scenario that worsens support and usage inputs for every row."""
    return scoring.stress_impact(
        read_table(spark, data_dir, "scoring_batches"),
        Registry(spark, data_dir).production(),
    )


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing features for each high-risk account, to guide outreach."""
    batches_df = read_table(spark, data_dir, "scoring_batches")
    return explanation.risk_reasons(
        batches_df, Registry(spark, data_dir).production(), ["row_id", BATCH, ID]
    )


def drift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the weekly shift in production scores relative to the snapshot."""
    snapshot_df, batches_df = (
        read_table(spark, data_dir, table)
        for table in ("account_snapshots", "scoring_batches")
    )
    return explanation.drift_impact(
        snapshot_df, batches_df, Registry(spark, data_dir).production()
    )
