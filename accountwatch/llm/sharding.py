"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many points on a hash ring. A row belongs to the arc that ends at the first point at or after its
key's hash, and is assigned to the first shard clockwise from there with spare capacity. Arcs are processed in ring
order, so the assignment depends only on the row count of each arc. Only those counts are collected to the driver,
and the rows themselves are shuffled once.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountwatch.llm.frames import integer_table, pack_rows, unpack_rows
from accountwatch.sources.workspace import checkpoint

# These two limits bound all data collected or broadcast by this module, regardless of row count.
MAX_RING_POINTS = 1 << 20
MAX_EXTRA_SALT_BUCKETS = 1 << 19

MIN_SALT_BUCKET_ROWS = 256


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    row_id: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` within that shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may hold ``1 + slack`` times the
    mean, rounded up, and fewer rows move when shards or rows are added.

    Rows with the same key share a shard until it is full; the rest overflow clockwise. Null is treated as a regular
    key, ``row_id`` breaks ties, and duplicate rows each get their own slot. Empty input gives empty output, and
    existing ``shard`` and ``slot`` columns are overwritten.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
        or not slack >= 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_POINTS} points, and slack must not be negative"
        )
    spark = df.sparkSession
    ring = checkpoint(ring_points(spark, num_shards, virtual_nodes))
    shard_by_arc = [shard for _, shard in sorted(ring.select("arc", "shard").collect())]

    hashed = pack_rows(
        df, position=F.xxhash64(key), draw=F.xxhash64(F.lit("lane"), row_id)
    )
    arc_rows = _with_arcs(hashed, ring, len(shard_by_arc))
    arc_keys = checkpoint(arc_rows.select("arc", "draw"))
    arc_counts = dict(arc_keys.groupBy("arc").count().collect())

    allocations = _fill_clockwise(
        shard_by_arc,
        arc_counts,
        _capacities(sum(arc_counts.values()), num_shards, slack),
    )
    rank_ranges = integer_table(
        spark, allocations, ("of_arc", "first_rank", "end_rank", "shard", "first_slot")
    )
    assigned = _rank_within_arcs(arc_rows, arc_keys, arc_counts).join(
        F.broadcast(rank_ranges),
        F.expr("arc = of_arc AND rank >= first_rank AND rank < end_rank"),
    )
    output_columns = {
        "shard": F.expr("int(shard)"),
        "slot": F.expr("first_slot + rank - first_rank"),
    }
    return unpack_rows(assigned.withColumns(output_columns), *output_columns)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to a new path, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def ring_points(spark: SparkSession, num_shards: int, virtual_nodes: int) -> DataFrame:
    """Build the hash ring: each ``point`` with its ``shard`` and the ``arc`` from the ``previous`` point to it."""
    nodes = spark.range(0, num_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"int(id div {virtual_nodes:d}) AS shard",
        f"xxhash64(shard, id % {virtual_nodes:d}) AS point",
    )
    window = Window.orderBy("point", "shard")
    return nodes.withColumns(
        {
            "arc": F.row_number().over(window) - 1,
            "previous": F.lag("point").over(window),
        }
    )


def _with_arcs(hashed: DataFrame, ring: DataFrame, num_points: int) -> DataFrame:
    """Add each row's arc with a range join bucketed by ring sector. Positions past the last point wrap to arc 0."""
    shift = 64 - num_points.bit_length()
    sector = F.expr(
        f"explode(sequence(shiftright(previous, {shift}), shiftright(point, {shift})))"
    )
    arc_sectors = F.broadcast(
        ring.select("arc", "previous", "point", sector.alias("sector"))
    )
    in_arc = F.expr(
        f"shiftright(position, {shift}) = sector AND position > previous AND position <= point"
    )
    return hashed.join(arc_sectors, in_arc, "left").select(
        *hashed.columns, F.expr("bigint(nvl(arc, 0)) AS arc")
    )


def _rank_within_arcs(
    arc_rows: DataFrame, arc_keys: DataFrame, arc_counts: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based rank within each arc. Large arcs are salted so that a hot key cannot overload one task."""
    bucket_size = max(
        MIN_SALT_BUCKET_ROWS,
        math.ceil(sum(arc_counts.values()) / MAX_EXTRA_SALT_BUCKETS),
    )
    bucket_counts = (
        (arc, math.ceil(num_rows / bucket_size)) for arc, num_rows in arc_counts.items()
    )
    salt_buckets = F.broadcast(
        integer_table(arc_rows.sparkSession, bucket_counts, ("arc", "lanes"))
    )

    def add_salt(df: DataFrame) -> DataFrame:
        return df.join(salt_buckets, "arc").withColumn("lane", F.pmod("draw", "lanes"))

    offset_expr = "sum(count) OVER (PARTITION BY arc ORDER BY lane) - count AS earlier"
    offsets = (
        add_salt(arc_keys)
        .groupBy("arc", "lane")
        .count()
        .selectExpr("arc", "lane", offset_expr)
    )
    rank = F.expr(
        "earlier + row_number() OVER (PARTITION BY arc, lane ORDER BY position, draw) - 1"
    )
    return (
        add_salt(arc_rows)
        .join(F.broadcast(offsets), ["arc", "lane"])
        .withColumn("rank", rank)
    )


def _capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _fill_clockwise(
    shard_by_arc: Sequence[int],
    arc_counts: Mapping[int, int],
    capacities: Sequence[int],
) -> Iterator[tuple[int, ...]]:
    """Allocate each arc's rows to shards, yielding ranges of (arc, first rank, end rank, shard, first slot).

    A full shard never regains capacity, so the search does not need to backtrack.
    """
    shard_counts = [0] * len(capacities)
    point = 0
    for arc in sorted(arc_counts):
        point, rank = max(point, arc), 0
        while rank < arc_counts[arc]:
            shard = shard_by_arc[point % len(shard_by_arc)]
            range_size = min(
                arc_counts[arc] - rank, capacities[shard] - shard_counts[shard]
            )
            if range_size:
                yield arc, rank, rank + range_size, shard, shard_counts[shard]
                rank += range_size
                shard_counts[shard] += range_size
            else:
                point += 1
