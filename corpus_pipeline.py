"""From raw documents to training shards: no toxic texts, near duplicates or benchmark leaks, mixed by source.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns. See the operators' docstrings for how
null and empty text, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.llm import queries
from accountwatch.llm.decontamination import drop_contaminated
from accountwatch.llm.frames import pack_rows, unpack_rows
from accountwatch.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from accountwatch.llm.sharding import assign_shards
from accountwatch.llm.simhash import drop_near_duplicates
from accountwatch.llm.toxicity import score_toxicity
from accountwatch.session import build_session, configure_shuffle_partitions
from accountwatch.sources.files import get_total_bytes
from accountwatch.sources.readers import table_path
from accountwatch.sources.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    scored = score_toxicity(
        pack_rows(docs, text=F.col("text")), queries.toxicity_model(spark, sf_dir)
    )
    return unpack_rows(scored.where(F.col("score") < queries.TOXICITY_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Copies keep their document ID."""
    packed = pack_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return unpack_rows(
        repeat_copies(
            mix_sources(packed, weights, queries.MIX_VOLUME, queries.MAX_COPIES)
        )
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including copies. Shard sizes differ by at most one row."""
    return assign_shards(docs, queries.SHARDS, key="text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage's result is written to Parquet and read back, so executor loss recomputes at most one stage. Results go
    under ``output``, which must not already contain any, or by default a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session()
    configure_shuffle_partitions(
        spark, get_total_bytes(spark, table_path(args.tables, "documents"))
    )
    run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
