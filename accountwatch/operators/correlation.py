"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.literals import quote_identifier, sql_text
from accountwatch.functions.numeric import finite
from accountwatch.operators.ordering import rank_summary
from accountwatch.operators.reshape import FEATURE_NO, feature_name, unpivot_numeric
from accountwatch.schema import LABEL
from accountwatch.sources.workspace import checkpoint


def pearson(df: DataFrame, group_cols: Sequence[str], x: str, y: str) -> DataFrame:
    """Return each group's count of complete ``pairs`` and their ``correlation``, null if either column is constant."""
    pairs_df = df.selectExpr(
        *group_cols,
        f"if({y} IS NULL, null, {x}) AS x",
        f"if({x} IS NULL, null, {y}) AS y",
    )
    correlation_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlation = _correlation_or_null(
        correlation_sql, "min(x) < max(x) AND min(y) < max(y)"
    )
    return pairs_df.groupBy(*group_cols).agg(F.expr("count(x) AS pairs"), correlation)


def label_correlations(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's correlation with the label, per group."""
    correlations_df = pearson(
        unpivot_numeric(df, features, [*group_cols, LABEL]),
        [*group_cols, FEATURE_NO],
        "value",
        f"double({LABEL})",
    )
    return correlations_df.select(
        *group_cols, feature_name(features).alias("feature"), "pairs", "correlation"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the correlation matrix by computing the upper triangle and mirroring it.

    Input rows are scanned once and never shuffled. Each pair's co-moment is the sum of its within-batch and
    between-batch components over the Arrow batches, which avoids catastrophic cancellation between large sums.
    """
    moments_df = checkpoint(_batch_moments(df, columns))
    means_df = moments_df.groupBy("x", "y").agg(
        *(F.expr(f"sum(n * {v}_mean) / sum(n) AS {v}_centre") for v in "xy")
    )

    def build_comoment_sql(v: str, w: str) -> str:
        return f"sum({v}{w} + n * ({v}_mean - {v}_centre) * ({w}_mean - {w}_centre))"

    correlation_sql = f"try_divide({build_comoment_sql('x', 'y')}, sqrt({build_comoment_sql('x', 'x')}) * sqrt({build_comoment_sql('y', 'y')}))"
    correlation = _correlation_or_null(
        correlation_sql, "min(x_min) < max(x_max) AND min(y_min) < max(y_max)"
    )
    upper_triangle_df = (
        moments_df.join(F.broadcast(means_df), ["x", "y"])
        .groupBy("x", "y")
        .agg(F.sum("n").alias("pairs"), correlation)
    )

    names_sql = f"array({', '.join(map(sql_text, columns))})"
    named_pairs_df = upper_triangle_df.selectExpr(
        "*", f"{names_sql}[x] AS a", f"{names_sql}[y] AS b"
    )
    return named_pairs_df.selectExpr(
        "explode(if(a = b, map(a, b), map(a, b, b, a))) AS (feature_a, feature_b)",
        "pairs",
        "if(a = b, signum(correlation), correlation) AS correlation",
    )


def rank_indicators(correlations_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank features by absolute correlation and flag the ``top_n`` for charting."""
    sort_key = F.round(F.abs("correlation"), 9).desc_nulls_last()
    ranked_df = rank_summary(correlations_df, [sort_key, "feature"], "rank_no")
    return ranked_df.withColumn("charted", F.col("rank_no") <= top_n)


def _correlation_or_null(correlation_sql: str, has_variance_sql: str) -> Column:
    is_defined_sql = f"{has_variance_sql} AND abs({correlation_sql}) < double('inf')"
    return F.expr(
        f"if({is_defined_sql}, greatest(-1D, least(1D, {correlation_sql})), null) AS correlation"
    )


def _batch_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, ranges, means and co-moments of complete rows per Arrow batch and column pair ``x <= y``."""
    stat_names = (
        "x_min",
        "x_max",
        "x_mean",
        "y_min",
        "y_max",
        "y_mean",
        "xx",
        "xy",
        "yy",
    )
    schema = pa.schema(
        {
            "x": pa.int32(),
            "y": pa.int32(),
            "n": pa.int64(),
            **dict.fromkeys(stat_names, pa.float64()),
        }
    )

    # These two functions do not reference this package, so executors only need NumPy and Arrow.
    def compute_pair_stats(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
        is_complete = ~(np.isnan(x) | np.isnan(y))
        x, y = x[is_complete], y[is_complete]
        if not len(x):
            return {"n": 0}
        x_mean, y_mean = x.mean(), y.mean()
        dx, dy = x - x_mean, y - y_mean
        stats = (
            x.min(),
            x.max(),
            x_mean,
            y.min(),
            y.max(),
            y_mean,
            (dx * dx).sum(),
            (dx * dy).sum(),
            (dy * dy).sum(),
        )
        return {"n": len(x), **dict(zip(stat_names, stats, strict=True))}

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            pairs = combinations_with_replacement(range(len(values)), 2)
            with np.errstate(over="ignore", invalid="ignore"):
                summaries = [
                    {"x": x, "y": y, **compute_pair_stats(values[x], values[y])}
                    for x, y in pairs
                ]
            yield pa.RecordBatch.from_pylist(summaries, schema)

    numeric_df = df.select(
        *(
            finite(f"double({quote_identifier(name)})").alias(f"_{idx}")
            for idx, name in enumerate(columns)
        )
    )
    return numeric_df.mapInArrow(
        summarise_batches,
        f"x int, y int, n bigint, {', '.join(f'{name} double' for name in stat_names)}",
    )
