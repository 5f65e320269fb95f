"""Histograms with a fixed number of bins, including empty bins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.metrics import floor_thousandths
from accountwatch.operators.lookup import Lookup

# Keeps a value within floating-point error of a bin edge in the bin that starts at that edge.
_EDGE_TOLERANCE = 1e-9


def value_ranges(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's minimum and maximum as ``lo`` and ``hi``, padded by 0.5 on each side if they are equal."""
    non_null_df = df.where(f"{value_col} IS NOT NULL")
    bounds_df = non_null_df.groupBy(*keys).agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    padding = "if(least = greatest, 0.5D, 0D)"
    return bounds_df.selectExpr(
        *keys, f"least - {padding} AS lo", f"greatest + {padding} AS hi"
    )


def equal_width_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bins: int,
    ranges_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``count`` of each group's values in equal-width bins over its range. Lower edges are inclusive.

    Pass ``ranges_df`` to avoid an extra scan of ``df`` when its ``value_ranges`` are available more cheaply.
    """
    bounds = Lookup.of(
        value_ranges(df, keys, value_col) if ranges_df is None else ranges_df
    )
    position = (
        f"nvl(try_divide({bins} * ({value_col} - lo), hi - lo), 0) + {_EDGE_TOLERANCE}D"
    )
    bin_index = F.expr(f"int(least(floor({position}), {bins - 1})) AS bin")
    counts_df = (
        bounds.join_to(df.where(f"{value_col} IS NOT NULL"), keys)
        .groupBy(*keys, "lo", "hi", bin_index)
        .count()
    )
    return _with_empty_bins(
        counts_df, [*keys, "lo", "hi"], range(bins), ["count"]
    ).selectExpr(
        *keys,
        "bin",
        f"round(lo + bin * (hi - lo) / {bins}, 9) AS lower_edge",
        f"round(lo + (bin + 1) * (hi - lo) / {bins}, 9) AS upper_edge",
        "count",
    )


def counts_from_thresholds(
    df: DataFrame,
    keys: Sequence[str],
    probability_col: str,
    grid: range,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Count the rows with a probability at or above each threshold in ``grid`` (in thousandths), in one pass.

    Returns one row per group and ``step`` with its ``threshold``. For each ``name: condition``, ``name`` counts the
    matching rows at or above the threshold and ``name_total`` counts all matching rows.
    """
    grid_index = F.floor((floor_thousandths(probability_col) - grid.start) / grid.step)
    bin_index = (
        F.least(F.greatest(grid_index, F.lit(-1)), F.lit(len(grid) - 1))
        .cast("int")
        .alias("bin")
    )
    aggs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    bins_df = _with_empty_bins(
        df.groupBy(*keys, bin_index).agg(*aggs),
        keys,
        range(-1, len(grid)),
        list(conditions),
    )

    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return bins_df.selectExpr(
        *keys,
        "bin AS step",
        f"({grid.start} + {grid.step} * bin) / 1000D AS threshold",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY bin DESC) AS {name}"
            for name in conditions
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_total"
            for name in conditions
        ),
    ).where("step >= 0")


def _with_empty_bins(
    counts_df: DataFrame, keys: Sequence[str], bins: range, count_cols: Sequence[str]
) -> DataFrame:
    """Fill in each group's missing bins with zero counts. The map collected per group has at most one entry per bin."""
    map_expr = f"map_from_entries(collect_list(struct(bin, struct({', '.join(count_cols)})))) AS occupied"
    grouped_df = counts_df.groupBy(*keys).agg(F.expr(map_expr))
    all_bins_df = grouped_df.selectExpr(
        "*", f"explode(sequence({bins[0]}, {bins[-1]})) AS bin"
    )
    return all_bins_df.selectExpr(
        *keys,
        "bin",
        *(f"nvl(occupied[bin].{name}, 0) AS {name}" for name in count_cols),
    )
