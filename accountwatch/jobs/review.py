"""Build the tables for the upload review page."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.functions.bands import DEFAULT_BANDS
from accountwatch.jobs.dashboard import model_panel
from accountwatch.jobs.inputs import read_drift_report
from accountwatch.jobs.score import score_uploads
from accountwatch.models.registry import Registry
from accountwatch.operators.drift_report import drift_flags, with_null_drift_flags
from accountwatch.operators.predictions import (
    compute_action_workload,
    band_counts,
    get_top_risk_predictions,
    compute_scoring_kpis,
)
from accountwatch.operators.uploads import EXTRA_COLUMNS, UPLOAD_ID
from accountwatch.schema import INPUTS, PREDICTION_COLUMNS
from accountwatch.session import run_concurrently
from accountwatch.sources.writers import write_table


def review_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    medium_threshold: float = DEFAULT_BANDS.medium,
    high_threshold: float = DEFAULT_BANDS.high,
    drift_report: str | None = None,
) -> DataFrame:
    """Score uploaded files with ``score_uploads``, and write one table per panel of the review page.

    Writes per-upload ``band_counts`` and ``action_summary``, ``model_overview``, and ``top_risks``, which is returned:
    each upload's 25 highest-risk rows with all their columns, joined with the upload's KPIs. No labelled data is
    required. The overview's drift flags come from ``drift_report``, and are null if it is omitted.
    """
    if drift_report is None:
        flags = with_null_drift_flags(spark.sql("SELECT 1"))
    else:
        flags = drift_flags(read_drift_report(spark, drift_report, by=()), by=())
    predictions = score_uploads(
        spark, source, output, model, medium_threshold, high_threshold
    )
    overview = flags.select("max_psi", "high_drift_flags").withColumns(
        model_panel(Registry(spark, model).production())
    )

    kpis = compute_scoring_kpis(predictions, UPLOAD_ID)
    top_predictions = get_top_risk_predictions(
        predictions, "line_no", by=UPLOAD_ID
    ).join(kpis, UPLOAD_ID)
    top_risks = top_predictions.select(
        *PREDICTION_COLUMNS,
        *INPUTS,
        *EXTRA_COLUMNS,
        UPLOAD_ID,
        "line_no",
        "rank_no",
        *kpis.columns[1:]
    )
    stored_top_risks, *_ = run_concurrently(
        spark,
        lambda: write_table(top_risks, output, "top_risks"),
        lambda: write_table(band_counts(predictions, UPLOAD_ID), output, "band_counts"),
        lambda: write_table(
            compute_action_workload(predictions, UPLOAD_ID), output, "action_summary"
        ),
        lambda: write_table(overview, output, "model_overview"),
    )
    return stored_top_risks
