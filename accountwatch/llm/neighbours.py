"""Approximate nearest neighbour search using cross-polytope LSH, with candidates ranked by exact cosine similarity.

Corpus rows and queries are shuffled by bucket, so neither side has to fit in memory. Candidate pairs are only
materialised as matrix products within a task, which emits just the top k for each query.
"""

import logging
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwatch.llm.cross_polytope import CrossPolytopeLSH
from accountwatch.llm.texts import to_list_array
from accountwatch.operators.lookup import Lookup
from accountwatch.sources.workspace import checkpoint

_log = logging.getLogger(__name__)

# A bucket is split into a grid of blocks if its corpus rows or queries exceed this many vector components. Skewed
# buckets with several times the mean row count, such as clusters of near-duplicates, are also split.
BLOCK_COMPONENTS = 1 << 21
CROWDING = 3

# Shuffling a vector to a Python worker costs about as much as this many cosine similarities in a matrix product.
COSINES_PER_MOVE = 1000

_FEWEST_TABLES = 2
_COSINES_AT_ONCE = 1 << 21
# Rounding error in matrix products varies, so candidates within this tolerance of the cutoff are also rescored.
_ROUNDING = 1e-12

_FOUND = "query_id bigint, vec_id bigint, score double"


class LSHIndex(NamedTuple):
    """The LSH tables, the indexed ``rows`` (``vec_id``, ``embedding``, ``buckets``) and the mean rows per bucket."""

    hashing: CrossPolytopeLSH
    rows: DataFrame
    bucket_rows: int

    def first_tables(self, tables: int) -> Self:
        """Return this index restricted to its first ``tables`` hash tables."""
        hashing = replace(self.hashing, signs=self.hashing.signs[:tables])
        return self._replace(
            hashing=hashing,
            rows=self.rows.withColumn("buckets", F.slice("buckets", 1, tables)),
        )


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 8,
    recall: float = 0.97,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and an ``embedding``. Corpus rows with the query's own ID are excluded. The
    score is the exact cosine similarity in double precision. Ranks start at 1, with ties broken by the smaller ID. A
    query returns fewer than ``k`` rows only if there are no more candidates.

    Search parameters are tuned on ``sample_size`` queries answered by brute force: the search uses the number of
    tables (up to ``tables``) and probes per table that reaches the target ``recall`` at the lowest cost. More tables
    mean fewer comparisons, but each shuffles the corpus once, so they pay off as query count and bucket size grow.

    Rows with a null ID are dropped, as are vectors that are null, all zero or contain a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows count once, other columns are ignored, and empty input gives empty
    output.
    """
    if min(k, tables, sample_size) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, tables and sample_size must be positive, and recall must lie in (0, 1]"
        )
    corpus = _filter_valid_vectors(corpus)
    queries = checkpoint(_filter_valid_vectors(queries))
    vectors = corpus.withColumn("asks", F.lit(False)).union(
        queries.withColumn("asks", F.lit(True))
    )
    n_rows, n_queries, n_dims = vectors.selectExpr(
        "count_if(NOT asks)", "count_if(asks)", "max(size(embedding))"
    ).first()
    # Use about as many buckets as rows per bucket to balance probe cost against comparison cost.
    hashing = CrossPolytopeLSH.draw(
        n_dims or 1, tables, (n_rows + n_queries).bit_length() // 2, seed
    )
    index = LSHIndex(
        hashing, _hash_vectors(corpus, hashing, k), 1 + n_rows // hashing.buckets
    )

    sample = (
        queries.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "embedding")
        .limit(sample_size)
        .toArrow()
    )
    probe_cost = (
        n_queries / max(n_rows, 1) + n_queries / hashing.buckets / COSINES_PER_MOVE
    )
    n_tables, n_probes = tune_search_params(
        hashing, *_exact_neighbours(index, sample, k), recall, probe_cost
    )
    _log.info(
        "Probing %d of %d buckets in each of %d tables",
        n_probes,
        hashing.buckets,
        n_tables,
    )
    index = index.first_tables(n_tables)
    probed = queries.withColumn("buckets", _probed_buckets(index.hashing, n_probes))
    neighbours = checkpoint(_search(index, checkpoint(probed), k))

    complete_ids = neighbours.where(f"rank = {k:d}").selectExpr("query_id AS vec_id")
    incomplete = checkpoint(queries.join(complete_ids, "vec_id", "left_anti"))
    if incomplete.isEmpty():
        return neighbours
    # These queries found fewer than k neighbours, so fall back to probing every bucket of the first table.
    fallback = _search(
        index,
        incomplete.withColumn(
            "buckets", F.expr(f"sequence(0L, {index.hashing.buckets - 1}L)")
        ),
        k,
    )
    return _top_k_per_query(neighbours.union(fallback).drop("rank"), k).select(
        neighbours.columns
    )


def tune_search_params(
    hashing: CrossPolytopeLSH,
    queries: np.ndarray,
    query_idx: np.ndarray,
    buckets: np.ndarray,
    recall: float,
    probe_cost: float,
) -> tuple[int, int]:
    """Return the number of tables and probes per table that reach the target ``recall`` at the lowest cost.

    ``queries`` holds the L2-normalised query vectors. For each ground-truth neighbour, ``query_idx`` gives the index
    of its query and ``buckets`` gives its bucket in every table. Each table costs 1, plus ``probe_cost`` per probe.
    """
    tables = np.arange(min(_FEWEST_TABLES, hashing.tables), hashing.tables + 1)
    if not len(query_idx):
        return int(tables[0]), 1
    max_probes = 2
    while True:
        probe_order = hashing.probe(queries, max_probes)
        misses = (
            probe_order[i] != bucket_ids[:, None]
            for i, bucket_ids in zip(query_idx, buckets, strict=True)
        )
        # Assume the next probe finds any neighbour that is still missing, so costs are never overestimated.
        first_hit = 1 + np.array(
            [np.logical_and.accumulate(missed, axis=1).sum(axis=1) for missed in misses]
        )
        earliest_hit = np.minimum.accumulate(first_hit, axis=1)[:, tables - 1]
        probes = np.quantile(earliest_hit, recall, axis=0, method="inverted_cdf")
        best = np.argmin(tables * (1 + probes * probe_cost))
        if probes[best] <= max_probes:
            return int(tables[best]), int(probes[best])
        max_probes *= 2


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )


def _hash_vectors(corpus: DataFrame, hashing: CrossPolytopeLSH, k: int) -> DataFrame:
    """Assign vectors to LSH buckets. Duplicate vectors tie on score, so only their k + 1 smallest IDs are kept."""

    @F.arrow_udf("array<bigint>")
    def assign(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            hashing.assign(_normalise_embeddings(embeddings, hashing.width))
        )

    hashed = corpus.selectExpr(
        "*", "xxhash64(embedding) AS low", "xxhash64(1, embedding) AS high"
    )
    window = Window.partitionBy("low", "high").orderBy("vec_id")
    ranked = hashed.withColumn("copy_no", F.dense_rank().over(window)).where(
        f"copy_no <= {k + 1:d}"
    )
    deduplicated = ranked.withColumn("previous", F.lag("vec_id").over(window)).where(
        "NOT (vec_id <=> previous)"
    )
    return checkpoint(
        deduplicated.select("vec_id", "embedding", assign("embedding").alias("buckets"))
    )


def _probed_buckets(hashing: CrossPolytopeLSH, n_probes: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def probe(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            hashing.probe(
                _normalise_embeddings(embeddings, hashing.width), n_probes
            ).reshape(-1, hashing.tables * n_probes)
        )

    return probe("embedding")


def _exact_neighbours(
    index: LSHIndex, sample: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's normalised vectors, plus the query index and buckets of each exact nearest neighbour."""
    width = index.hashing.width

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(
                sample, pa.table(batch), width, k, "buckets"
            ).to_batches()

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(search_partition, f"{_FOUND}, buckets array<bigint>"), k
    ).toArrow()
    query_idx = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    return (
        _normalise_embeddings(sample["embedding"], width),
        query_idx,
        np.array(ground_truth["buckets"].to_pylist()),
    )


def _search(index: LSHIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find each query's top k among the rows in its ``buckets``. Buckets that no query probes are not shuffled."""
    width = index.hashing.width
    bucket_exprs = ("vec_id", "embedding", "explode(buckets) AS bucket")
    corpus_df = index.rows.selectExpr(*bucket_exprs)
    query_df = queries.selectExpr(*bucket_exprs)

    def count_blocks(df: DataFrame, side: str, max_rows: float) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.ceil(F.count("*") / max_rows).alias(f"{side}_blocks")
        )

    row_blocks = count_blocks(
        corpus_df, "row", min(BLOCK_COMPONENTS / width, CROWDING * index.bucket_rows)
    )
    block_counts = Lookup.of(
        row_blocks.join(
            count_blocks(query_df, "query", BLOCK_COMPONENTS / width), "bucket"
        )
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = block_counts.join_to(df, ["bucket"]).selectExpr(
            "bucket",
            "vec_id",
            "embedding",
            f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        # Both sides often share lineage, so re-alias the columns to avoid ambiguous self-join references.
        return salted.toDF(*salted.columns)

    def search_block(query_block: pa.Table, rows: pa.Table) -> pa.Table:
        return _brute_force_knn(query_block, rows, width, k)

    keys = ("bucket", "row_block", "query_block")
    cogrouped = (
        add_salt(query_df, "query", "row")
        .groupBy(*keys)
        .cogroup(add_salt(corpus_df, "row", "query").groupBy(*keys))
    )
    return _top_k_per_query(cogrouped.applyInArrow(search_block, _FOUND), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top k distinct rows. Duplicates from different hash tables share a score and a rank."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.dense_rank().over(window))
        .where(f"rank <= {k:d}")
        .distinct()
    )


def _brute_force_knn(
    queries: pa.Table, rows: pa.Table, width: int, k: int, *extra_cols: str
) -> pa.Table:
    """Return each query's exact k nearest neighbours in ``rows``, along with their ``extra_cols``."""
    query_vecs = _normalise_embeddings(queries["embedding"], width)
    row_vecs = _normalise_embeddings(rows["embedding"], width)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    batch_results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    batch_size = max(1, _COSINES_AT_ONCE // max(len(rows), 1))
    for start in range(0, len(queries) if len(rows) else 0, batch_size):
        approx_scores = query_vecs[start : start + batch_size] @ row_vecs.T
        approx_scores[query_ids[start : start + batch_size, None] == row_ids] = -np.inf
        cutoff = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
            :, -min(k, len(rows)), None
        ]
        query_idx, row_idx = np.nonzero(approx_scores > cutoff - _ROUNDING)
        query_idx += start
        scores = _dot_products(query_vecs, query_idx, row_vecs, row_idx).clip(-1, 1)
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        batch_results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*batch_results, strict=True))
    extras = {name: rows[name].take(row_idx) for name in extra_cols}
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": scores,
            **extras,
        }
    )


def _dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products for the given row pairs, using a fixed summation order for reproducible results."""
    batches = np.array_split(
        np.arange(len(left_idx)), 1 + len(left_idx) * left.shape[1] // _COSINES_AT_ONCE
    )
    return np.concatenate(
        [
            (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


def _normalise_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert embeddings to a float64 matrix with zero-padded, L2-normalised rows."""
    matrix = np.zeros((len(embeddings), width))
    value_mask = np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[value_mask] = (
        pc.list_flatten(embeddings).cast(pa.float64(), safe=False).to_numpy()
    )
    # Divide by the largest absolute component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
