"""Operational reports built from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.functions.bands import Bands
from accountwatch.operators import predictions
from accountwatch.operators.histograms import value_ranges
from accountwatch.operators.predictions import (
    deduplicate_predictions,
    get_latest_predictions,
    with_bands,
)
from accountwatch.schema import BATCH, ID, PREDICTION_COLUMNS, PROBABILITY
from accountwatch.sources.readers import read_table


def risk_bands(
    spark: SparkSession, data_dir: str, medium: float = 0.30, high: float = 0.60
) -> DataFrame:
    """Reassign risk bands to logged predictions using the given thresholds, without rescoring."""
    return with_bands(
        deduplicate_predictions(_read_prediction_log(spark, data_dir), ID),
        Bands(medium, high),
    )


def risk_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly count and share of predictions in each of the three risk bands."""
    return predictions.band_counts(
        with_bands(deduplicate_predictions(_read_prediction_log(spark, data_dir)))
    )


def scoring_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count, high-risk count and mean probability per week."""
    return predictions.compute_scoring_kpis(
        with_bands(deduplicate_predictions(_read_prediction_log(spark, data_dir)))
    )


def action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly workload per recommended action, ranked largest first."""
    return predictions.compute_action_workload(
        with_bands(deduplicate_predictions(_read_prediction_log(spark, data_dir), ID))
    )


def top_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-risk predictions per week with their band and recommended action."""
    candidates_df = predictions.filter_top_k_candidates(
        _read_prediction_log(spark, data_dir), "prediction_id"
    )
    top_risk_df = predictions.get_top_risk_predictions(
        deduplicate_predictions(candidates_df, ID), "prediction_id"
    )
    return with_bands(top_risk_df).select(
        BATCH, "rank_no", "prediction_id", *PREDICTION_COLUMNS
    )


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly probability histogram with 25 equal-width bins over that week's range."""
    log_df = _read_prediction_log(spark, data_dir)
    # Duplicates do not affect min or max, so the ranges can skip the deduplication shuffle.
    return predictions.compute_probability_histogram(
        deduplicate_predictions(log_df), value_ranges(log_df, [BATCH], PROBABILITY)
    )


def band_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly band counts for every threshold pair available in the dashboard."""
    return predictions.count_bands_by_thresholds(
        deduplicate_predictions(_read_prediction_log(spark, data_dir))
    )


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week account transitions between risk bands."""
    return predictions.count_band_transitions(
        get_latest_predictions(_read_prediction_log(spark, data_dir))
    )


def review_capacity_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked weekly review queue of the top 10% of scored accounts by risk."""
    return predictions.build_review_queue(
        get_latest_predictions(_read_prediction_log(spark, data_dir))
    )


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend at risk per week and segment, using contracts as of the batch date."""
    contracts_df = read_table(spark, data_dir, "account_contracts")
    return predictions.compute_spend_at_risk(
        get_latest_predictions(_read_prediction_log(spark, data_dir)), contracts_df
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
