"""Run exploratory data analysis on the labelled snapshot."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.jobs.inputs import read_training_data
from accountwatch.operators.correlation import correlation_matrix, rank_indicators
from accountwatch.operators.profile import (
    compute_feature_histograms,
    compute_label_distribution,
    compute_risk_rates,
)
from accountwatch.schema import LABEL, NUMERIC_INPUTS
from accountwatch.session import run_concurrently
from accountwatch.sources.writers import write_csv, write_table


def explore_snapshot(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the tables for the exploratory charts and rank the numeric inputs by correlation with the label."""
    accounts, _ = read_training_data(spark, data)
    return write_exploration(accounts, output)


def write_exploration(accounts: DataFrame, output: str) -> DataFrame:
    """Write the exploratory analysis tables for validated accounts and return the ranked risk indicators."""

    def write_correlations() -> DataFrame:
        matrix = write_table(
            correlation_matrix(accounts, (*NUMERIC_INPUTS, LABEL)),
            output,
            "correlation_matrix",
        )
        label_correlations = matrix.where(
            f"feature_b = '{LABEL}' AND feature_a <> '{LABEL}'"
        )
        indicators = rank_indicators(
            label_correlations.selectExpr(
                "feature_a AS feature", "pairs", "correlation"
            )
        )
        write_csv(indicators, output, "risk_indicators")
        return indicators

    ranked_indicators, *_ = run_concurrently(
        accounts.sparkSession,
        write_correlations,
        lambda: write_table(
            compute_label_distribution(accounts), output, "target_distribution"
        ),
        lambda: write_table(
            compute_feature_histograms(accounts), output, "numeric_histograms"
        ),
        lambda: write_table(
            compute_risk_rates(accounts), output, "risk_rate_by_segment"
        ),
    )
    return ranked_indicators
