"""Build the drift report from numeric, categorical and prediction metrics, and derive summary views from it."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from accountwatch.functions.bands import BAND_NAMES, DEFAULT_BANDS, Bands
from accountwatch.functions.stability import severity
from accountwatch.operators.category_drift import (
    categorical_drift,
    category_psi,
    category_shares,
)
from accountwatch.operators.lookup import Lookup, materialise
from accountwatch.operators.numeric_drift import numeric_drift
from accountwatch.operators.ordering import top_rows
from accountwatch.operators.predictions import deduplicate_predictions
from accountwatch.operators.reshape import FEATURE_NO
from accountwatch.schema import BAND, BATCH, ID, LABEL, PROBABILITY
from accountwatch.session import run_concurrently
from accountwatch.sources.workspace import checkpoint

# Identifier, label and metadata columns, which are excluded from drift monitoring.
_NON_FEATURE_COLUMNS = (ID, LABEL, BATCH, "row_id", "received_at", "split")

_VALUE_COLUMNS = (
    "reference_value",
    "current_value",
    "absolute_change",
    "percent_change",
    "psi_score",
)


class MonitoredFeatures(NamedTuple):
    """The columns to monitor for drift. Reports list the numeric ones first."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def shared_features(baseline_df: DataFrame, current_df: DataFrame) -> MonitoredFeatures:
    """Return the features common to both tables, in baseline order. Numeric features must be numeric in both."""
    current_types = {field.name: field.dataType for field in current_df.schema}
    is_numeric = {
        field.name: isinstance(field.dataType, NumericType)
        and isinstance(current_types[field.name], NumericType)
        for field in baseline_df.schema
        if field.name in current_types and field.name not in _NON_FEATURE_COLUMNS
    }
    return MonitoredFeatures(
        tuple(name for name, numeric in is_numeric.items() if numeric),
        tuple(name for name, numeric in is_numeric.items() if not numeric),
    )


def feature_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str] = (BATCH,),
    features: MonitoredFeatures | None = None,
) -> DataFrame:
    """Build the drift report for every monitored feature and period, with ``feature_no`` giving the feature order.

    ``metric_type`` is 'numeric_mean_and_psi' for a numeric feature's means and PSI, 'categorical_psi' for a
    categorical feature's PSI, and 'category_distribution_change' for the shares of each of its categories. Every input
    row falls in a category, so ``current_rows`` in the 'categorical_psi' rows is also the period's row count.
    """
    features = features or shared_features(baseline_df, current_df)
    tasks = []
    if features.numeric:
        tasks.append(lambda: _numeric_rows(baseline_df, current_df, features, by))
    if features.categorical:
        tasks.append(lambda: _categorical_rows(baseline_df, current_df, features, by))
    if not tasks:
        raise ValueError(
            "The two tables share no column that could be watched for drift"
        )
    reports = run_concurrently(baseline_df.sparkSession, *tasks)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )


def prediction_stats(predictions_df: DataFrame) -> DataFrame:
    """Compute each batch's ``mean`` probability and its share of predictions in each band."""
    share_exprs = (
        F.expr(f"avg(double({BAND} = '{band}')) AS {band}") for band in BAND_NAMES
    )
    return predictions_df.groupBy(BATCH).agg(
        F.avg(PROBABILITY).alias("mean"), *share_exprs
    )


def prediction_report(stats_df: DataFrame, feature_report_df: DataFrame) -> DataFrame:
    """Unpivot ``prediction_stats`` into report rows for each ``feature_report`` batch, even one with no predictions."""
    stack_rows = [f"'prediction_distribution_shift', '{PROBABILITY}', 'mean', mean"]
    stack_rows += [
        f"'prediction_category_share', '{BAND}', '{band}', nvl({band}, 0D)"
        for band in BAND_NAMES
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric_type, feature, category, current_value)"
    batches_df = feature_report_df.select(BATCH).distinct()
    return _as_report(
        batches_df.join(stats_df, BATCH, "left").selectExpr(BATCH, stack_expr), [BATCH]
    )


def combine_reports(features_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Union both reports, sorted within each batch: each feature followed by its categories, then the predictions."""
    df = (
        features_df.drop("current_rows")
        .unionByName(predictions_df, allowMissingColumns=True)
        .hint("rebalance", BATCH)
    )
    return df.sortWithinPartitions(
        BATCH, F.asc_nulls_last(FEATURE_NO), "metric_type", "category"
    ).drop(FEATURE_NO)


def summarise_drift(report_df: DataFrame, baseline_row_count: int) -> DataFrame:
    """Return one row per batch with its row count, maximum PSI, drift status and drifted features.

    ``report_df`` must be a ``feature_report`` that covers at least one categorical feature.
    """
    psi_df = report_df.where(
        "metric_type IN ('numeric_mean_and_psi', 'categorical_psi')"
    )
    max_exprs = (
        F.max("current_rows").alias("current_rows"),
        F.max("psi_score").alias("max_psi"),
    )
    agg_df = psi_df.groupBy(BATCH).agg(
        *max_exprs, _features_with_severity("high"), _features_with_severity("moderate")
    )
    return agg_df.select(
        BATCH,
        F.lit(baseline_row_count).cast("bigint").alias("reference_rows"),
        "current_rows",
        "max_psi",
        severity("max_psi").alias("drift_status"),
        "high_features",
        "moderate_features",
    )


def drift_flags(report_df: DataFrame, by: Sequence[str] = (BATCH,)) -> DataFrame:
    """Return each batch's maximum PSI and count of high-severity report rows, including per-category rows."""
    return report_df.groupBy(*by).agg(
        F.expr("nvl(max(psi_score), 0D) AS max_psi"),
        F.expr("count_if(drift_severity = 'high') AS high_drift_flags"),
    )


def with_null_drift_flags(df: DataFrame) -> DataFrame:
    """Add the columns of ``drift_flags`` as null, for when drift has not been measured."""
    return df.selectExpr(
        "*", "double(null) AS max_psi", "bigint(null) AS high_drift_flags"
    )


def largest_drift(report_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each batch's top report rows by PSI. Scores that differ only by floating-point error count as ties."""
    order_by = [F.round("psi_score", 9).desc(), "feature", "metric_type", "category"]
    ranked_df = top_rows(
        report_df.where("psi_score IS NOT NULL"), [BATCH], order_by, limit
    )
    return ranked_df.select(
        BATCH,
        "rank_no",
        "metric_type",
        "feature",
        "category",
        "psi_score",
        "drift_severity",
    )


def first_period(df: DataFrame, period_col: str) -> Column:
    """Build a filter for the earliest period, using a literal to allow predicate pushdown and partition pruning."""
    return F.col(period_col) == F.lit(df.select(F.min(period_col)).first()[0])


def drift_from_first_period(
    df: DataFrame, period_col: str, features: MonitoredFeatures
) -> DataFrame:
    """Compute PSI per feature and period for any table, using the earliest period as the baseline."""
    report_df = feature_report(
        df.where(first_period(df, period_col)), df, [period_col], features
    )
    psi_df = report_df.where("metric_type <> 'category_distribution_change'").join(
        df.groupBy(period_col).count(), period_col
    )
    return psi_df.selectExpr(
        period_col, "feature", "count AS row_count", "psi_score", "drift_severity"
    )


def prediction_drift(log_df: DataFrame, bands: Bands = DEFAULT_BANDS) -> DataFrame:
    """Compute drift in the logged probabilities and their bands against the first batch with a non-null probability."""
    deduped_df = checkpoint(
        deduplicate_predictions(log_df.where(f"{PROBABILITY} IS NOT NULL")).drop(
            "prediction_id"
        )
    )
    scored_df = deduped_df.withColumn(BAND, bands.of(PROBABILITY))
    baseline_df = scored_df.where(first_period(scored_df, BATCH))
    probability_drift_df, band_drift_df = run_concurrently(
        log_df.sparkSession,
        lambda: numeric_drift(baseline_df, scored_df, [PROBABILITY], [BATCH]),
        lambda: materialise(categorical_drift(baseline_df, scored_df, [BAND], [BATCH])),
    )
    return probability_drift_df.join(
        band_drift_df.selectExpr(BATCH, "psi_score AS band_psi"), BATCH
    ).selectExpr(
        BATCH,
        "current_rows AS predictions",
        "current_mean AS mean_probability",
        "psi_score",
        "band_psi",
        "drift_severity",
    )


def _numeric_rows(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: MonitoredFeatures,
    by: Sequence[str],
) -> DataFrame:
    changes_df = numeric_drift(
        baseline_df, current_df, features.numeric, by
    ).selectExpr(
        *by,
        FEATURE_NO,
        "'numeric_mean_and_psi' AS metric_type",
        "feature",
        "reference_mean AS reference_value",
        "current_mean AS current_value",
        "current_mean - reference_mean AS absolute_change",
        "try_divide(current_mean - reference_mean, reference_mean) AS percent_change",
        "psi_score",
    )
    return _as_report(changes_df, [*by, FEATURE_NO])


def _categorical_rows(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: MonitoredFeatures,
    by: Sequence[str],
) -> DataFrame:
    keys = [*by, FEATURE_NO]
    shares_lookup = Lookup.settled(
        category_shares(baseline_df, current_df, features.categorical, by)
    )
    psi_df = category_psi(shares_lookup.frame, features.categorical, by)
    changes_df = shares_lookup.with_totals(
        psi_df.select(*keys, "feature", "psi_score"), keys
    ).selectExpr(
        "*",
        "'category_distribution_change' AS metric_type",
        "reference_share AS reference_value",
        "current_share AS current_value",
        "current_share - reference_share AS absolute_change",
    )
    overall_df = _as_report(
        psi_df.selectExpr("*", "'categorical_psi' AS metric_type"),
        [*keys, "current_rows"],
    )
    report_df = overall_df.unionByName(
        _as_report(changes_df, keys), allowMissingColumns=True
    )
    return report_df.withColumn(FEATURE_NO, F.col(FEATURE_NO) + len(features.numeric))


def _as_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Conform rows to the report schema. Missing value columns default to null and a missing category column to ''."""
    existing_cols = set(df.columns)
    category_expr = "category" if "category" in existing_cols else "'' AS category"
    value_exprs = (
        name if name in existing_cols else f"double(null) AS {name}"
        for name in _VALUE_COLUMNS
    )
    report_df = df.selectExpr(
        *keys, "metric_type", "feature", category_expr, *value_exprs
    )
    return report_df.withColumn("drift_severity", severity("psi_score"))


def _features_with_severity(level: str) -> Column:
    """List the features with the given severity, in report order. The collected list is bounded by the column count."""
    names = f"sort_array(collect_list(if(drift_severity = '{level}', struct({FEATURE_NO}, feature), null))).feature"
    return F.expr(
        f"if(size({names}) = 0, 'none', array_join({names}, ', ')) AS {level}_features"
    )
