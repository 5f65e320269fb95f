"""Tests for SimHash, vantage-point tree search and near-duplicate grouping against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from accountwatch.llm.components import connected_components
from accountwatch.llm.queries import simhash_groups
from accountwatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from accountwatch.llm.vantage import ShardMap, near_pairs
from accountwatch.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_near_pairs_brute_force(fingerprints, max_distance):
    is_near = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    return set(map(tuple, np.argwhere(is_near).tolist()))


def find_connected_components(node_ids, edges):
    labels = list(node_ids)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_clustered_fingerprints(count, seed):
    """Generate random fingerprints, chains of mutated copies and one dense cluster, each about a third of the total."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 3)]
    for step in range(2 * count // 3):
        parent = fingerprints[0] if step % 2 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 9])
def test_near_pairs_matches_brute_force(max_distance):
    fingerprints = generate_clustered_fingerprints(2000, seed=max_distance)
    actual = {
        tuple(pair)
        for batch in near_pairs(fingerprints, max_distance, leaf_size=16)
        for pair in batch.T.tolist()
    }
    assert actual == find_near_pairs_brute_force(fingerprints, max_distance)


@pytest.mark.parametrize("sample", [slice(None, None, 10), [0] * 40, []])
def test_near_pairs_share_a_shard_regardless_of_sample(sample):
    fingerprints = generate_clustered_fingerprints(2000, seed=8)
    shards = [set() for _ in fingerprints]
    for index, shard in zip(
        *ShardMap.grow(fingerprints[sample], 4, per_shard=8).route(fingerprints),
        strict=True,
    ):
        shards[index].add(shard)
    assert all(
        shards[a] & shards[b] for a, b in find_near_pairs_brute_force(fingerprints, 4)
    )


def test_sharding_limits_shard_size_and_pairwise_comparisons():
    fingerprints = generate_clustered_fingerprints(90_000, seed=2)
    _, shards = ShardMap.grow(fingerprints[::20], 4, per_shard=32).route(fingerprints)
    sizes = np.unique(shards, return_counts=True)[1]
    assert sizes.max() < len(fingerprints) / 20
    assert (sizes**2).sum() < len(fingerprints) ** 2 / 3


def test_connected_components_merge_across_tasks(spark):
    node_ids = random.Random(1).sample(range(-500, 500), 300)
    edges = [(i, i + 1) for i in range(199) if i != 120] + [
        (200, i) for i in range(201, 290)
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"node": node_ids[a], "root": node_ids[b]} for a, b in edges]
        )
    )
    expected = [
        edge
        for edge in zip(
            node_ids, find_connected_components(node_ids, edges), strict=True
        )
        if edge[0] != edge[1]
    ]
    assert sorted(
        map(tuple, connected_components(edges_df, links_per_task=60).collect())
    ) == sorted(expected)


def test_distributed_search_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(3000, seed=5)
    node_ids = fingerprints.view(np.int64).tolist()
    components_df = connected_components(
        link_fingerprints(spark.createDataFrame(pa.table({"node": node_ids})), 4)
    )
    roots = dict(components_df.collect())
    assert [roots.get(node, node) for node in node_ids] == find_connected_components(
        node_ids, find_near_pairs_brute_force(fingerprints, 4)
    )


def test_simhash_groups_matches_brute_force(spark, medium_tables):
    documents = pq.read_table(f"{medium_tables}/documents.parquet").sort_by("doc_id")
    fingerprints = [
        compute_reference_simhash(text) for text in documents["text"].to_pylist()
    ]
    components = find_connected_components(
        documents["doc_id"].to_pylist(),
        find_near_pairs_brute_force(np.array(fingerprints, np.uint64), 4),
    )
    rows = collect_records(simhash_groups(spark, medium_tables), "doc_id")
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == components
    assert len(set(components)) < len(set(fingerprints)) < len(fingerprints)


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(random.Random(3), 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, long_text),
        (7, long_text + " one more"),
        (8, "twice"),
        (8, "twice"),
        (9, "X"),
    ]
    return [*rows, (None, "X"), (None, "on its own")]


def test_groups_edge_case_rows(spark, odd_rows):
    documents_df = with_clashing_columns(
        make_documents_df(spark, odd_rows), "fingerprint", "component_id"
    )
    components = [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 3, 3, None]
    expected = [
        (doc_id, f"{compute_reference_simhash(text):016x}", component)
        for (doc_id, text), component in zip(odd_rows, components, strict=True)
    ]
    assert sorted(
        map(tuple, near_duplicate_groups(documents_df).collect()), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("small_rows", [lookup.MAX_SMALL_ROWS, 0])
def test_deduplication_keeps_one_row_per_group_with_or_without_broadcast(
    spark, odd_rows, monkeypatch, small_rows
):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", small_rows)
    deduplicated_rows = collect_records(
        drop_near_duplicates(with_clashing_columns(make_documents_df(spark, odd_rows))),
        "doc_id",
    )
    assert [row["doc_id"] for row in deduplicated_rows] == [0, 3, 4, 5, 6, 8, None]
    assert_clashing_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
