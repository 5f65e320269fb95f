"""Tests for cross-polytope LSH and nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accountwatch.llm import neighbours
from accountwatch.llm.cross_polytope import CrossPolytopeLSH, hadamard
from accountwatch.llm.neighbours import tune_search_params, nearest_neighbours
from accountwatch.llm.queries import embedding_neighbours
from tests.llm.support import with_clashing_columns
from tests.support import collect_records


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([{"vec_id": i, "embedding": v} for i, v in rows], schema)
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def verify_and_compute_recall(result_df, vectors, query_ids):
    """Assert that cosine scores and their ranking are correct, then return recall@5."""
    rows = collect_records(result_df, "query_id", "rank")
    unit_vectors = l2_normalise(vectors)
    hits = 0
    assert [(row["query_id"], row["rank"]) for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for index, query_id in enumerate(query_ids):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -np.inf
        top_k = rows[5 * index : 5 * index + 5]
        assert [row["score"] for row in top_k] == pytest.approx(
            [cosines[row["vec_id"]] for row in top_k], abs=1e-14
        )
        assert top_k == sorted(top_k, key=lambda row: (-row["score"], row["vec_id"]))
        hits += len(
            {row["vec_id"] for row in top_k}
            & set(np.argsort(-cosines, kind="stable")[:5].tolist())
        )
    return hits / len(rows)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.kron(
        np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]]
    ) / math.sqrt(8)
    columns = np.random.default_rng(1).normal(size=(8, 3))
    assert hadamard(columns) == pytest.approx(matrix @ columns)


def test_probing_starts_at_assigned_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeLSH.draw(dimensions=8, tables=3, bucket_bits=10, seed=1)
    points = l2_normalise(np.random.default_rng(2).normal(size=(50, 8)))
    probe_order = lsh.probe(points, 1024)
    assert lsh.axes == (8, 8, 2)
    assert (probe_order[:, :, 0] == lsh.assign(points)).all()
    assert (probe_order[:, :, :7] == lsh.probe(points, 7)).all()
    assert (np.sort(probe_order.reshape(50, -1)) == np.arange(3 * 1024)).all()


@pytest.mark.parametrize("recall", [0.9, 1])
def test_tuning_minimises_cost_at_target_recall_and_adds_tables_as_probe_cost_rises(
    recall,
):
    lsh = CrossPolytopeLSH.draw(dimensions=16, tables=6, bucket_bits=8, seed=1)
    rng = np.random.default_rng(5)
    queries = l2_normalise(rng.normal(size=(41, 16)))
    query_indices = np.repeat(np.arange(41), 3)
    buckets = lsh.assign(
        l2_normalise(queries[query_indices] + rng.normal(scale=0.25, size=(123, 16)))
    )
    hits = lsh.probe(queries, 256)[query_indices] == buckets[:, :, None]
    feasible = [
        (t, p)
        for t in range(2, 7)
        for p in range(1, 257)
        if hits[:, :t, :p].any(axis=(1, 2)).mean() >= recall
    ]

    params_by_cost = {
        cost: tune_search_params(lsh, queries, query_indices, buckets, recall, cost)
        for cost in (0.001, 0.11, 100)
    }
    for cost, params in params_by_cost.items():
        assert (
            params
            == min(
                (tables * (1 + probes * cost), tables, probes)
                for tables, probes in feasible
            )[1:]
        )
    assert params_by_cost[0.001][0] == 2 < params_by_cost[100][0]


def test_recall_holds_for_out_of_sample_queries(spark):
    vectors = (
        np.random.default_rng(3).normal(size=(3000, 24))
        * np.linspace(0.1, 9, 3000)[:, None]
    )
    corpus_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id % 5 = 0"), sample_size=60
    )
    assert 0.92 <= verify_and_compute_recall(result_df, vectors, range(0, 3000, 5)) < 1


@pytest.mark.parametrize(
    ("spread", "block_components"), [(0, 8 * 40), (0.01, neighbours.BLOCK_COMPONENTS)]
)
def test_skewed_corpus_is_searched_in_blocks(
    spark, monkeypatch, spread, block_components
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", block_components)
    vectors = np.random.default_rng(4).normal(size=(900, 8))
    vectors[::3] = vectors[0] + spread * vectors[::3]
    corpus_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id % 4 = 0"), tables=3, recall=1
    )
    assert verify_and_compute_recall(result_df, vectors, range(0, 900, 4)) == 1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [1e-300]),
        (4, [0.0, 0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    corpus_df = with_clashing_columns(
        make_vectors_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0])]
        ),
        "score",
    )
    result_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id = 1 OR vec_id >= 5"), recall=0.1
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 0.0),
        (1, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("corpus_is_empty", [True, False])
def test_empty_corpus_or_query_set_returns_no_rows(spark, corpus_is_empty):
    input_dfs = make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1.0, 2.0])])
    assert (
        nearest_neighbours(
            *(input_dfs if corpus_is_empty else input_dfs[::-1])
        ).collect()
        == []
    )


def test_embedding_neighbours_meets_target_recall(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        verify_and_compute_recall(
            embedding_neighbours(spark, medium_tables),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )
