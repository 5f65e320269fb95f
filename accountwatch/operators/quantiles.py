"""Exact quantiles for groups of any size, using iterative histogram refinement.

Spark's ``percentile`` collects every distinct value of a group in one task. This module only aggregates counts:
the first pass counts values in fixed bins (cells) and finds those containing the target ranks, and each later pass
refines only those cells. Two passes handle tens of millions of values per group, and each additional pass
multiplies that by ``FAN_OUT``. The input rows are never sorted or shuffled, and ties add no overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwatch.functions.numeric import round_to_significant_bits
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.reshape import FEATURE_NO, unpivot_numeric

# With ten significant bits, each integer up to 1,024 has its own cell and all doubles map to about two million cells.
CELL_BITS = 10
FAN_OUT = 65_536

# Round cutoffs so that floating-point error from interpolation cannot put a value on the wrong side of one.
CUTOFF_DECIMALS = 9

INNER_DECILES = range(10, 100, 10)

# This accuracy limits the sketch's rank error to 0.05%.
SKETCH_ACCURACY = 2_000

_GROUP_FACTS = ("observed", "least", "greatest", "distinct_values")


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    numerators: Sequence[int],
    denominator: int = 100,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` at each ``numerator / denominator``, grouped by ``keys``.

    Expects finite values and non-null keys. Returns one row per group with at least one non-null value: the keys,
    ``observed``, ``least``, ``greatest``, the ``quantiles`` array, and ``distinct_values`` (null unless the first
    pass can determine it).
    """
    df = df.where("value IS NOT NULL").select(
        *keys, "value", round_to_significant_bits("value", CELL_BITS).alias("cell")
    )

    # Target ranks are zero-based and scaled by ``denominator``. Keep ranges that contain a target's floor or ceiling rank.
    target_ranks = f"transform(array({', '.join(f'{numerator:d}' for numerator in numerators)}), part -> part * (observed - 1))"
    contains_target = f"exists({target_ranks}, place -> place > {denominator:d} * (below - 1) AND place < {denominator:d} * (below + size))"

    ranges = Lookup.of(_build_initial_ranges(df, keys).where(contains_target))
    while not ranges.frame.where(f"lo < hi AND size > {FAN_OUT}").isEmpty():
        ranges = Lookup.of(_refine_ranges(df, ranges, keys).where(contains_target))
    single_value_ranges = _refine_ranges(df, ranges, keys).where(contains_target)

    group_values = single_value_ranges.groupBy(*keys, *_GROUP_FACTS).agg(
        F.expr("collect_list(struct(below, lo)) AS found")
    )
    lower, upper = (
        f"array_max(filter(found, v -> {denominator} * v.below <= place + {offset}).lo)"
        for offset in (0, denominator - 1)
    )
    weight = f"place % {denominator} / {denominator}D"
    neighbours = f"transform({target_ranks}, place -> struct({lower} AS a, {upper} AS b, {weight} AS weight))"
    quantiles = f"transform({neighbours}, n -> if(n.a = n.b, n.a, n.a * (1 - n.weight) + n.b * n.weight))"
    return group_values.selectExpr(*keys, *_GROUP_FACTS, f"{quantiles} AS quantiles")


def cutoff(rows: DataFrame, column: str, percentile: int) -> float | None:
    """Return an exact percentile of a column for use as a threshold, or None if the column has no finite values."""
    quantiles = compute_exact_quantiles(
        unpivot_numeric(rows, [column]), [FEATURE_NO], [percentile]
    )
    row = quantiles.selectExpr(f"round(quantiles[0], {CUTOFF_DECIMALS})").first()
    return row[0] if row else None


def compute_approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate ``compute_exact_quantiles`` in one pass; each quantile is an observed value near the target rank.

    Groups with only null values are kept, with null ``quantiles``.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return df.groupBy(*keys).agg(
        F.expr("count(value) AS observed"),
        F.expr("min(value) AS least"),
        F.expr("max(value) AS greatest"),
        F.expr(
            f"approx_percentile(value + 0D, array({fractions}), {SKETCH_ACCURACY}) AS quantiles"
        ),
    )


def _range_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS size"),
        F.expr("min(value) AS lo"),
        F.expr("max(value) AS hi"),
    ]


def _build_initial_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one range per non-empty cell: ``size`` values from ``lo`` to ``hi``, preceded by ``below`` smaller values."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cells = df.groupBy(*keys, "cell").agg(*_range_aggregates())
    return cells.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY lo) - size AS below",
        f"sum(size) OVER ({partition_clause}) AS observed",
        f"min(lo) OVER ({partition_clause}) AS least",
        f"max(hi) OVER ({partition_clause}) AS greatest",
        f"if(every(lo = hi) OVER ({partition_clause}), count(*) OVER ({partition_clause}), null) AS distinct_values",
    )


def _refine_ranges(df: DataFrame, ranges: Lookup, keys: Sequence[str]) -> DataFrame:
    """Split each multi-value range by distinct value if it has at most ``FAN_OUT`` rows, otherwise into equal-width bins."""
    multi_value_ranges = ranges.where("lo < hi")
    values_in_range = multi_value_ranges.join_to(df, [*keys, "cell"]).where(
        "value BETWEEN lo AND hi"
    )
    subrange_key = F.expr(
        f"if(size <= {FAN_OUT}, value, floor((value - lo) / (hi - lo) * {FAN_OUT})) AS part"
    )
    subranges = (
        values_in_range.groupBy(*keys, "cell", "below", *_GROUP_FACTS, subrange_key)
        .agg(*_range_aggregates())
        .drop("part")
    )

    parent_window = Window.partitionBy(*keys, "below").orderBy("lo")
    refined_ranges = subranges.unionByName(ranges.frame.where("lo = hi")).repartition(
        *keys
    )
    return refined_ranges.withColumn(
        "below", F.expr("below - size") + F.sum("size").over(parent_window)
    )
