"""Numeric feature drift: the population stability index (PSI) over bins derived from baseline deciles.

The current rows are read once and never shuffled, regardless of the number of columns and periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.stability import (
    DEFAULT_BINS,
    bin_number,
    psi_term,
    severity,
)
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import rank_summary
from accountwatch.operators.quantiles import (
    CUTOFF_DECIMALS,
    INNER_DECILES,
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from accountwatch.operators.reshape import FEATURE_NO, feature_name, unpivot_numeric

_SEGMENT = "_segment"


@dataclass(frozen=True)
class Bins:
    """The inner bin ``edges`` for each feature and each segment defined by the ``within`` columns.

    ``most`` is the requested number of bins; ties in the baseline can leave a feature with fewer.
    """

    features: tuple[str, ...]
    within: tuple[str, ...]
    table: Lookup
    most: int = DEFAULT_BINS

    @property
    def keys(self) -> list[str]:
        return [*self.within, FEATURE_NO]

    def assign(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per input row and feature with its ``value`` and ``bin``, both null for missing values."""
        values_df = unpivot_numeric(df, self.features, [*keep_cols, *self.within])
        joined_df = self.table.join_to(values_df, self.keys, "left")
        return joined_df.select(
            *keep_cols,
            *self.keys,
            "value",
            bin_number("value", "edges", self.most).alias("bin"),
        )


def quantile_bins(
    baseline_df: DataFrame,
    features: Sequence[str],
    within: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> Bins:
    """Build bins from the baseline's distinct exact quantiles (deciles by default).

    If ties leave no quantile between the minimum and maximum, fall back to equal-width bins: as many as there are
    distinct values, capped at ``bins``. The ``within`` columns must not be null.
    """
    if bins < 2:
        raise ValueError(f"Drift needs at least two bins, not {bins}")
    keys = [*within, FEATURE_NO]
    values_df = unpivot_numeric(baseline_df, features, within)
    edges_lookup = Lookup.of(
        _with_edges(
            compute_exact_quantiles(values_df, keys, range(1, bins), bins), bins
        )
    )

    missing_edges = edges_lookup.where("edges IS NULL")
    if not missing_edges.frame.isEmpty():
        tied_df = missing_edges.join_to(values_df, keys, "left_semi")
        cardinality_df = tied_df.groupBy(*keys).agg(
            F.count_distinct("value").alias("distinct_values")
        )
        fallback_df = _with_edges(
            missing_edges.frame.drop("distinct_values").join(cardinality_df, keys), bins
        )
        edges_lookup = Lookup.of(
            edges_lookup.frame.where("edges IS NOT NULL").unionByName(fallback_df)
        )
    return Bins(tuple(features), tuple(within), edges_lookup, bins)


def estimated_bins(baseline_df: DataFrame, features: Sequence[str]) -> Bins:
    """Build bins from approximate deciles, computed in a single pass over the baseline."""
    deciles_df = compute_approx_quantiles(
        unpivot_numeric(baseline_df, features), [FEATURE_NO], INNER_DECILES
    )
    edges_df = deciles_df.selectExpr(
        FEATURE_NO, "array_distinct(quantiles) AS edges", "least < greatest AS varies"
    )
    return Bins(tuple(features), (), Lookup.of(edges_df))


def _with_edges(quantiles_df: DataFrame, bins: int) -> DataFrame:
    """Add ``edges``, which is null if it depends on a distinct count that has not been computed yet."""
    cutoffs = f"array_distinct(transform(array(least) || quantiles || array(greatest), q -> round(q, {CUTOFF_DECIMALS})))"
    bin_count = f"int(if(distinct_values > {bins}, {bins}, distinct_values))"
    equal_width_edges = f"""transform(
        array_repeat(0, {bin_count} - 1),
        (_, i) -> round(least + (i + 1) * (greatest - least) / {bin_count}, {CUTOFF_DECIMALS}))"""
    edges = f"if(size({cutoffs}) >= 3, slice({cutoffs}, 2, size({cutoffs}) - 2), {equal_width_edges})"
    return quantiles_df.withColumns(
        {"edges": F.expr(edges), "varies": F.expr("least < greatest")}
    )


def compare_numbers(
    baseline_df: DataFrame, current_df: DataFrame, bins: Bins, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each period (``by``) and segment of ``current_df`` with the baseline, one row per feature.

    Each side has a non-null count (``_rows``), a ``_mean`` and bin ``_counts``. ``psi_score`` is 0 and
    ``contributions`` is null if the baseline has fewer than two distinct values or the period has no values.
    """
    ref_stats_df = _profile(baseline_df, bins, (), "reference")
    cur_stats_df = _profile(current_df, bins, by, "current")
    joined_df = bins.table.join_to(
        cur_stats_df.join(ref_stats_df, bins.keys, "left"), bins.keys, "left"
    )
    comparison_df = joined_df.withColumns(
        {
            "feature": feature_name(bins.features),
            "reference_rows": F.expr("nvl(reference_rows, 0)"),
            "edges": F.expr("nvl(edges, array())"),
            "contributions": F.when(
                F.expr("varies AND current_rows > 0"), _contributions()
            ),
        }
    )
    psi_df = comparison_df.withColumn(
        "psi_score", F.expr("nvl(aggregate(contributions, 0D, (a, b) -> a + b), 0D)")
    )
    return psi_df.withColumn("drift_severity", severity("psi_score"))


def numeric_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Run ``compare_numbers`` over the baseline's ``quantile_bins`` for each segment defined by ``within``.

    Rows with a null in those columns belong to no segment; use ``category_label`` to assign them one.
    """
    if not within:
        return compare_numbers(
            baseline_df, current_df, quantile_bins(baseline_df, features, bins=bins), by
        )

    # The segment key is looked up and hashed once per row and feature; an integer surrogate key halves that time.
    segment_lookup = Lookup.of(
        rank_summary(current_df.select(*within).distinct(), within, _SEGMENT)
    )
    ref_keyed_df, cur_keyed_df = (
        segment_lookup.join_to(df, within) for df in (baseline_df, current_df)
    )
    drift_df = compare_numbers(
        ref_keyed_df,
        cur_keyed_df,
        quantile_bins(ref_keyed_df, features, [_SEGMENT], bins),
        by,
    )
    return segment_lookup.join_to(drift_df, [_SEGMENT]).drop(_SEGMENT)


def bin_details(drift_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``compare_numbers`` output into per-bin PSI contributions, numbered from 1. A null edge is unbounded."""
    bins_df = drift_df.selectExpr(
        "*", "posexplode(slice(contributions, 1, size(edges) + 1)) AS (i, contribution)"
    )
    return bins_df.selectExpr(
        *keep_cols,
        "feature",
        "i + 1 AS bin",
        "get(edges, i - 1) AS lower_edge",
        "get(edges, i) AS upper_edge",
        "reference_counts[i] AS reference_rows",
        "current_counts[i] AS current_rows",
        "contribution",
    )


def _profile(df: DataFrame, bins: Bins, by: Sequence[str], prefix: str) -> DataFrame:
    counts = ", ".join(f"count_if(bin = {bin_index})" for bin_index in range(bins.most))
    aggs = (
        f"count(value) AS {prefix}_rows",
        f"avg(value) AS {prefix}_mean",
        f"array({counts}) AS {prefix}_counts",
    )
    return bins.assign(df, by).groupBy(*by, *bins.keys).agg(*map(F.expr, aggs))


def _contributions() -> Column:
    return F.zip_with(
        "reference_counts",
        "current_counts",
        lambda ref_count, cur_count: psi_term(
            ref_count / F.col("reference_rows"), cur_count / F.col("current_rows")
        ),
    )
