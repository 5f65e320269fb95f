"""Exploratory data analysis (EDA) queries for the labelled snapshot."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.jobs.explore import explore_snapshot
from accountwatch.operators import correlation, profile
from accountwatch.schema import LABEL, NUMERIC_INPUTS
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.workspace import new_scratch_path


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account count, share and balanced class weight for each label."""
    return profile.compute_label_distribution(
        read_table(spark, data_dir, "account_snapshots")
    )


def risk_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by their share of high-risk accounts."""
    return profile.compute_risk_rates(read_table(spark, data_dir, "account_snapshots"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric inputs and the label."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "account_snapshots"), (*NUMERIC_INPUTS, LABEL)
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts in 30 equal-width bins for each charted input."""
    return profile.compute_feature_histograms(
        read_table(spark, data_dir, "account_snapshots")
    )


def eda_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all EDA tables and return the numeric inputs ranked by correlation with the label."""
    output = output or new_scratch_path(spark, "exploration")
    return explore_snapshot(spark, table_path(data_dir, "account_snapshots"), output)
