"""Queries that apply the corpus operators, with production settings, to a directory of tables.

Every query takes ``(spark, data_dir)`` and returns its result for the whole table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.llm.decontamination import flag_contaminated
from accountwatch.llm.line_dedup import remove_repeated_windows
from accountwatch.llm.mixing import cyclic_weights, mix_sources
from accountwatch.llm.neighbours import nearest_neighbours
from accountwatch.llm.quality import fit_quality_model, score_quality
from accountwatch.llm.sharding import assign_shards
from accountwatch.llm.simhash import near_duplicate_groups
from accountwatch.llm.token_counts import count_tokens
from accountwatch.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from accountwatch.sources.readers import table_path

QUERY_EVERY, NEIGHBOURS = 50, 5
SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Holdout labels are excluded from training so they can be used to evaluate the classifiers.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.3
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(table_path(data_dir, table))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by row count, with each document's shard, slot, stored size and checksum.

    The text is the shard key, so identical texts share a shard as long as it has capacity.
    """
    return assign_shards(
        read(spark, data_dir, "documents").select("doc_id", "text"), SHARDS, key="text"
    ).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 8L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence, and report what was removed."""
    return remove_repeated_windows(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(read(spark, data_dir, "documents"), TOKENIZER_FILE).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels from training."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = fit_quality_model(documents, labels.where(f"NOT ({QUALITY_HELD_OUT})"))
    return score_quality(documents, model).select(
        *_prediction_columns(QUALITY_HELD_OUT, QUALITY_THRESHOLD)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's target."""
    documents = read(spark, data_dir, "documents")
    mixed = mix_sources(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels from training."""
    documents = read(spark, data_dir, "documents")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select(*_prediction_columns(TOXICITY_HELD_OUT, TOXICITY_THRESHOLD))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the matching items and their spans."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(documents, read(spark, data_dir, "benchmark")).drop("text")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").where(f"NOT ({TOXICITY_HELD_OUT})")
    return fit_toxicity_model(read(spark, data_dir, "documents"), labels)


def _prediction_columns(holdout_expr: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        F.expr(holdout_expr).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
