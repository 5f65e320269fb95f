"""Near-duplicate detection by SimHash (Charikar, 2002), with an exact search in vantage-point trees.

Texts are read once. Fingerprints are deduplicated before the search, and each shard emits only enough edges to
connect its components, so the cost of a duplicate group is linear in its size.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from accountwatch.llm.frames import document_key, pack_rows, unpack_rows
from accountwatch.llm.texts import map_texts, share
from accountwatch.llm.vantage import ShardMap, near_pairs
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import top_rows
from accountwatch.sources.workspace import checkpoint

SHINGLE_SEED = 42

# The sample affects only shard balance, never which pairs are found.
MAX_SAMPLE = 1 << 20
SAMPLE_PER_SHARD = 64

_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each connected component
    is labelled with its smallest id. The search is exact, so no pair is missed.

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved. A row with a
    null id still connects other rows, and ``component_id`` is null only if every member's id is null. Other columns
    are ignored, and empty input gives empty output.
    """
    return _components(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    components = _components(documents, shingle_words, max_distance)
    keep_flags = components.groupBy(
        "document", F.expr("document.doc_id <=> component_id AS stays")
    ).count()
    duplicates = Lookup.of(keep_flags.where("count > 1 OR NOT stays").drop("count"))
    # If the texts must be shuffled, use a hash join to avoid sorting them.
    join_hint = "broadcast" if duplicates.small else "shuffle_hash"
    keyed = pack_rows(documents, document=document_key())
    deduped = keyed.join(duplicates.frame.hint(join_hint), "document", "left_anti")

    repeated_keys = duplicates.frame.where("stays")
    if not repeated_keys.isEmpty():
        copies = keyed.join(repeated_keys.hint(join_hint), "document", "left_semi")
        deduped = deduped.unionByName(
            top_rows(copies, ["document"], [F.xxhash64(F.to_json("row"))], 1).drop(
                "rank_no"
            )
        )
    return unpack_rows(deduped)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a UTF-8 text's SimHash as a signed integer, setting each bit present in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive
    words (or all, if there are fewer), joined by spaces and hashed with XXH64. Repeated shingles count each time.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints (``node``) giving the same components as all pairs within range.

    Shard size grows with the square root of the fingerprint count, to about three million for thirty billion.
    """
    num_nodes = nodes.count()
    shard_size = max(
        16 * math.isqrt(num_nodes), SAMPLE_PER_SHARD * num_nodes // MAX_SAMPLE, 1
    )
    sample_df = nodes.where(
        F.pmod(F.xxhash64("node"), F.lit(shard_size)) < SAMPLE_PER_SHARD
    ).limit(2 * MAX_SAMPLE)
    sample = np.sort(sample_df.toArrow()["node"].to_numpy()).view(np.uint64)
    get_shard_map = share(
        nodes.sparkSession, ShardMap.grow(sample, max_distance, SAMPLE_PER_SHARD)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            indices, shard_ids = get_shard_map().route(fingerprints.view(np.uint64))
            yield pa.record_batch({"shard": shard_ids, "node": fingerprints[indices]})

    def find_edges(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["node"].to_numpy())
        roots = np.arange(len(fingerprints))
        for left, right in near_pairs(fingerprints.view(np.uint64), max_distance):
            roots = union_sets(roots, left, right)
        return build_star_edges(fingerprints, roots)

    return (
        nodes.mapInArrow(route, "shard bigint, node bigint")
        .groupBy("shard")
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


def _components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, fingerprint (as ``node``) and ``component_id``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs at least one word, and max_distance must lie between 0 and 63"
        )

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    hashed = checkpoint(
        pack_rows(
            documents, document=document_key(), node=map_texts(hash_texts, "bigint")
        ).drop("row")
    )
    nodes = checkpoint(
        hashed.groupBy("node").agg(
            F.min("document.doc_id").alias("first"), F.count("*").alias("size")
        )
    )
    roots = connected_components(link_fingerprints(nodes.select("node"), max_distance))

    members = checkpoint(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    groups = members.groupBy("root").agg(
        F.expr("min(first) AS component_id"), F.expr("sum(size) AS size")
    )
    # Most documents are singletons, which need no lookup entry because they fall back to their own id.
    labels = (
        Lookup.of(groups.where("size > 1").drop("size"))
        .join_to(members, ["root"])
        .select("node", "component_id")
    )
    labelled = Lookup.of(labels).join_to(hashed, ["node"], "left")
    return labelled.withColumn(
        "component_id", F.coalesce("component_id", "document.doc_id")
    )
