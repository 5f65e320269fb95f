"""Tests for consistent hashing with bounded loads against a sequential-insertion reference."""

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accountwatch.llm.queries import document_shards
from accountwatch.llm.sharding import assign_shards, ring_points, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import collect_records


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assigns_rows_to_first_clockwise_shard_with_capacity(spark, slack):
    df = spark.range(503).selectExpr("id AS doc_id", "xxhash64(id) AS hash")
    rows = collect_records(assign_shards(df, 5, virtual_nodes=4, slack=slack))
    ring = collect_records(ring_points(spark, 5, 4), "point")
    points = [node["point"] for node in ring]
    capacities = [math.ceil(1.1 * 503 / 5)] * 5 if slack else [101, 101, 101, 100, 100]

    loads, overflow_count = Counter(), 0
    for row in sorted(
        rows, key=lambda row: (bisect_left(points, row["hash"]) % 20, row["hash"])
    ):
        start_index = bisect_left(points, row["hash"])
        clockwise_shards = [
            ring[(start_index + step) % 20]["shard"] for step in range(20)
        ]
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        assert (row["shard"], row["slot"]) == (shard, loads[shard])
        loads[shard] += 1
        overflow_count += shard != clockwise_shards[0]
    assert loads.total() == 503
    assert overflow_count


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id")
    before, after = (
        collect_records(assign_shards(df, num_shards), "doc_id")
        for num_shards in (24, 25)
    )
    assert_shards_balanced_and_contiguous(after, 25)
    assert (
        sum(
            old["shard"] != new["shard"] for old, new in zip(before, after, strict=True)
        )
        < 0.15 * 20_000
    )


def test_hot_key_overflows_and_is_ranked_across_partitions(spark, configured):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id div 6)) AS text"
    )
    sharded_df = assign_shards(df, 8, key="text")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(sharded_df)
    )
    rows = collect_records(
        sharded_df.withColumn("task", F.spark_partition_id()), "doc_id"
    )
    assert_shards_balanced_and_contiguous(rows, 8)
    assert len({row["task"] for row in rows if row["text"] == "hot"}) > 3
    assert len({(row["text"], row["shard"]) for row in rows}) <= 1501 + 8
    repartitioned_rows = collect_records(
        assign_shards(df.repartition(5), 8, key="text"), "doc_id"
    )
    assert [(row["shard"], row["slot"]) for row in repartitioned_rows] == [
        (row["shard"], row["slot"]) for row in rows
    ]


def test_edge_case_and_duplicate_rows_each_get_a_slot(spark):
    df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, None),
            (None, None),
            (3, "x"),
            (9, "y" * 3_000_000),
        ],
    )
    rows = collect_records(
        assign_shards(with_clashing_columns(df, "Shard", "slot"), 24, key="text")
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 4
    assert_shards_balanced_and_contiguous(rows, 24)
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).selectExpr("id AS doc_id"), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_manifest_has_size_and_checksum_for_every_document(spark, small_tables):
    documents = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    manifest = collect_records(document_shards(spark, small_tables), "doc_id")
    assert_shards_balanced_and_contiguous(manifest, 24)
    assert [(row["doc_id"], row["size"], row["text_crc32"]) for row in manifest] == [
        (row["doc_id"], len(row["text"].encode()) + 8, zlib.crc32(row["text"].encode()))
        for row in documents
    ]
