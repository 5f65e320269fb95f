"""Ranks, running totals and latest rows for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwatch.operators.lookup import Lookup
from accountwatch.sources.workspace import checkpoint

SortOrder = Sequence[str | Column]


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, measures: Mapping[str, str]
) -> DataFrame:
    """For each ``name: expr`` in ``measures``, add the group's running sum ``name`` and its total ``name_total``.

    ``order_by`` must be unique within a group. Rows are range-partitioned and each partition is summed
    independently; groups that span partitions are then offset by their sums in the other partitions.
    """
    # Range boundaries come from sampling, so checkpoint to fix them before the partitions are read twice.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", F.struct(*keys) if keys else F.lit(0)
    )

    # At most two groups extend beyond any one partition, so the broadcast is bounded by the number of partitions.
    joined_df = partitioned_df.join(
        F.broadcast(_partition_offsets(partitioned_df, measures)),
        ["_group", "_slice"],
        "left",
    )

    partition_window = Window.partitionBy("_slice", *keys)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name, expr in measures.items():
        sum_expr = F.expr(f"sum({expr})")
        totals[name] = sum_expr.over(running_window) + F.expr(
            f"nvl(_carry.{name}_before, 0)"
        )
        totals[f"{name}_total"] = sum_expr.over(partition_window) + F.expr(
            f"nvl(_carry.{name}_elsewhere, 0)"
        )
    return joined_df.withColumns(totals).drop("_group", "_slice", "_carry")


def _partition_offsets(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """For each partition of a multi-partition group, sum the group over the preceding and over all other partitions."""
    sums_df = df.groupBy("_group", "_slice").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    )
    offset_fields = ", ".join(
        f"sum({name}) OVER (PARTITION BY _group ORDER BY _slice) - {name} AS {name}_before, "
        f"sum({name}) OVER (PARTITION BY _group) - {name} AS {name}_elsewhere"
        for name in measures
    )
    offsets_df = sums_df.selectExpr(
        "_group",
        "_slice",
        f"struct({offset_fields}) AS _carry",
        "count(*) OVER (PARTITION BY _group) AS slices",
    )
    return offsets_df.where("slices > 1").drop("slices")


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, for groups of any size."""
    return running_totals(df, keys, order_by, {output_col: "1"}).drop(
        f"{output_col}_total"
    )


def rank_summary(
    summary_df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of a summary from 1, in a single task if it is small and across partitions otherwise."""
    lookup = Lookup.of(summary_df)
    if lookup.small:
        sorted_df = lookup.frame.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(
            output_col, F.expr("int(monotonically_increasing_id()) + 1")
        )
    return number_rows(lookup.frame, order_by, output_col).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank_no``.

    Spark applies the window group limit before the shuffle, so even a skewed group sends at most ``limit`` rows per
    task. This only applies up to ``windowGroupLimitThreshold``; larger limits fall back to ``number_rows``.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked_df.where(f"rank_no <= {limit:d}")
    top_df = number_rows(df, order_by, "rank_no", keys).where(f"rank_no <= {limit:d}")
    return top_df.withColumn("rank_no", F.col("rank_no").cast("int"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. As in ``top_rows``, hot keys are reduced before the shuffle."""
    return top_rows(df, keys, [F.desc(name) for name in order_by], 1).drop("rank_no")
