"""Detect documents with exact or approximate benchmark matches so they can be excluded from training."""

import logging
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.llm.frames import pack_rows, unpack_rows
from accountwatch.llm.qgrams import MatchingConfig, PassageIndex
from accountwatch.llm.texts import map_texts, share
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import running_totals
from accountwatch.sources.workspace import checkpoint

DEFAULT_MATCHING = MatchingConfig()

# A block's index uses roughly 50 times this much memory in each Python worker.
BLOCK_BYTES = 4 << 20

UNKNOWN_ITEM = -1

_LOG = logging.getLogger(__name__)

_MATCHES = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
_ARROW_MATCH = pa.struct(
    {"item_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "edits": pa.int32()}
)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the full ``text`` for benchmark items (``item_id``, ``text``) and add ``contaminated`` and ``matches``.

    Each match holds the item ID, its character span in the text (zero-based, end-exclusive) and the edit distance of
    its closest passage. ``MatchingConfig`` defines the match criteria. Matching ignores case, punctuation and
    whitespace, and has no false negatives.

    The benchmark is broadcast in blocks of ``block_bytes``, rounded up to a whole item. Documents are scanned once
    per block, and are not shuffled if there is only one block.

    Null and empty texts on either side never match. Benchmark items are deduplicated, and a null item ID is reported
    as -1. Duplicate documents are preserved, empty input gives empty output, and an empty benchmark flags nothing.
    Output columns overwrite existing columns of the same name. Items with no letters or digits are skipped, and their
    count is logged as a warning.
    """
    matched = _with_matches(documents, benchmark, config, block_bytes)
    return unpack_rows(
        matched.withColumn("contaminated", F.size("matches") > 0),
        "contaminated",
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, unchanged."""
    return unpack_rows(
        _with_matches(documents, benchmark, config, block_bytes).where(
            F.size("matches") == 0
        )
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchingConfig, block_bytes: int
) -> DataFrame:
    if not (
        0 <= config.error_rate < 1
        and 1 <= config.q <= config.passage_length / 2
        and block_bytes > 0
    ):
        raise ValueError(
            "error_rate must lie in [0, 1), q between 1 and half a passage, and a block must have bytes"
        )
    match_exprs = (
        _find_matches(documents.sparkSession, index)
        for index in _build_indexes(benchmark, config, block_bytes)
    )
    text_hash = F.struct(
        F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high")
    )
    matched = pack_rows(
        documents,
        content=text_hash,
        matches=next(match_exprs, F.array().cast(_MATCHES)),
    )

    # Process the remaining blocks one at a time, checkpointing only their matches before loading the next block.
    extra_matches = [
        checkpoint(documents.select(text_hash.alias("content"), F.explode(expr)))
        for expr in match_exprs
    ]
    if not extra_matches:
        return matched
    by_text = (
        reduce(lambda left, right: left.union(right), extra_matches)
        .distinct()
        .groupBy("content")
    )
    joined = Lookup.of(by_text.agg(F.collect_list("col").alias("more"))).join_to(
        matched, ["content"], "left"
    )
    return joined.withColumn(
        "matches", F.expr("sort_array(matches || nvl(more, array()))")
    )


def _build_indexes(
    benchmark: DataFrame, config: MatchingConfig, block_bytes: int
) -> Iterator[PassageIndex]:
    items = benchmark.where("text <> ''").selectExpr(
        f"nvl(bigint(item_id), {UNKNOWN_ITEM}) AS item_id", "text"
    )
    cumulative = running_totals(
        items.distinct(), [], ["item_id", "text"], {"bytes": "octet_length(text)"}
    )
    block_expr = f"(bytes - octet_length(text)) div {block_bytes:d} AS block"
    blocks = Lookup.of(
        cumulative.selectExpr(block_expr, "item_id", "binary(text) AS text")
    ).frame
    skipped_count = (
        benchmark.where("nvl(text, '') = ''")
        .select("item_id", "text")
        .distinct()
        .count()
    )
    for block_id in range(blocks.selectExpr("nvl(max(block) + 1, 0)").first()[0]):
        table = blocks.where(f"block = {block_id}").toArrow()
        skipped_count += table.num_rows
        if index := PassageIndex.build(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), config
        ):
            skipped_count -= index.indexed_rows
            yield index
    if skipped_count:
        _LOG.warning(
            "Benchmark items not searched, as they have no letter or digit: %d",
            skipped_count,
        )


def _find_matches(spark: SparkSession, index: PassageIndex) -> Column:
    get_index = share(spark, index)
    return map_texts(
        lambda texts: pa.array(get_index().search(texts), pa.list_(_ARROW_MATCH)),
        _MATCHES,
    )
