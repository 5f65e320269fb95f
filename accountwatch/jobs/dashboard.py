"""Build the tables for the account teams' dashboard."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.bands import DEFAULT_BANDS, Bands
from accountwatch.jobs.inputs import read_batches, read_drift_report, read_training_data
from accountwatch.models.model import RiskModel
from accountwatch.models.registry import Registry
from accountwatch.models.scoring import score_accounts
from accountwatch.operators.drift_report import (
    drift_flags,
    feature_report,
    with_null_drift_flags,
)
from accountwatch.operators.lookup import Lookup, materialise
from accountwatch.operators.predictions import (
    compute_action_workload,
    band_counts,
    filter_top_k_candidates,
    get_top_risk_predictions,
    compute_scoring_kpis,
    with_bands,
)
from accountwatch.schema import BATCH, ID, METRICS, PROBABILITY
from accountwatch.session import run_concurrently
from accountwatch.sources.workspace import checkpoint
from accountwatch.sources.writers import write_table
from accountwatch.validation import require_rows


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    baseline: str | None = None,
    medium_threshold: float = DEFAULT_BANDS.medium,
    high_threshold: float = DEFAULT_BANDS.high,
    batch_date: date | None = None,
    drift_report: str | None = None,
) -> DataFrame:
    """Score the batches with the production model and write one table for each dashboard panel.

    Writes ``band_counts``, ``top_risks``, ``action_summary`` and ``overview``. Returns ``overview``, which has the
    scoring KPIs, drift flags and ``model_panel`` columns for each batch. Drift flags are computed against a
    ``baseline`` or taken from an existing ``drift_report``, which avoids two scans of the batches. They are null for
    batches covered by neither.
    """
    if baseline is not None and drift_report is not None:
        raise ValueError(
            "Drift flags come from a baseline or from a drift report, not from both"
        )
    bands = Bands(medium_threshold, high_threshold)
    production_model, batches, baseline_accounts = run_concurrently(
        spark,
        Registry(spark, model).production,
        lambda: read_batches(spark, source, batch_date),
        lambda: (
            None
            if baseline is None
            else read_training_data(spark, baseline, "Drift baseline")[0]
        ),
    )
    require_rows(batches, "Scoring data")
    existing_report = (
        None if drift_report is None else read_drift_report(spark, drift_report)
    )

    def compute_drift_flags() -> DataFrame | None:
        report = (
            existing_report
            if baseline_accounts is None
            else feature_report(baseline_accounts, batches)
        )
        return None if report is None else materialise(drift_flags(report))

    flags, kpis = run_concurrently(
        spark,
        compute_drift_flags,
        lambda: _write_scoring_panels(batches, production_model, bands, output),
    )
    overview = (
        with_null_drift_flags(kpis)
        if flags is None
        else kpis.join(flags, BATCH, "left")
    )
    return write_table(
        overview.withColumns(model_panel(production_model)), output, "overview"
    )


def model_panel(model: RiskModel) -> dict[str, Column]:
    """Return literal columns for the model's name and saved test metrics. Missing metrics default to 0."""
    test_metrics = model.test_metrics or {}
    name = F.lit("unknown" if model.name is None else model.name)
    return {
        "best_model": name,
        **{metric: F.lit(test_metrics.get(metric) or 0.0) for metric in METRICS},
    }


def _write_scoring_panels(
    batches: DataFrame, model: RiskModel, bands: Bands, output: str
) -> DataFrame:
    """Write the panels that depend on predictions and return the scoring KPIs for each batch.

    All rows are scored once and checkpointed with only the required columns. Only the highest-risk rows are
    read again, to include their input features.
    """
    key = "row_id" if "row_id" in batches.columns else ID
    hashed_batches = batches.withColumn("_mark", F.xxhash64(BATCH, key))
    scores = checkpoint(
        score_accounts(hashed_batches, model).select(
            BATCH, *dict.fromkeys((ID, key)), "_mark", PROBABILITY
        )
    )
    banded_scores = with_bands(scores, bands)

    def write_top_risks() -> None:
        top_risk_lookup = Lookup.of(
            get_top_risk_predictions(filter_top_k_candidates(scores, key), key).select(
                "_mark"
            )
        )
        top_risk_rows = top_risk_lookup.join_to(
            hashed_batches, ["_mark"], "left_semi"
        ).drop("_mark")
        write_table(
            get_top_risk_predictions(score_accounts(top_risk_rows, model, bands), key),
            output,
            "top_risks",
        )

    kpis, *_ = run_concurrently(
        batches.sparkSession,
        lambda: materialise(compute_scoring_kpis(banded_scores)),
        write_top_risks,
        lambda: write_table(band_counts(banded_scores), output, "band_counts"),
        lambda: write_table(
            compute_action_workload(banded_scores), output, "action_summary"
        ),
    )
    return kpis
