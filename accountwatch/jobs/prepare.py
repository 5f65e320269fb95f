"""Split the labelled snapshot and transform it into feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.jobs.inputs import read_training_data
from accountwatch.models.preprocessing import (
    STATISTICS_TABLE,
    VOCABULARY_TABLE,
    model_vectors,
    numeric_statistics,
    vocabulary,
)
from accountwatch.operators.splits import SEED, stratified_split
from accountwatch.schema import ID, LABEL
from accountwatch.session import run_concurrently
from accountwatch.sources.writers import write_table
from accountwatch.validation import LabelCounts

SPLITS_TABLE = "splits"


def split_snapshot(
    spark: SparkSession, data: str, output: str, seed: int = SEED
) -> DataFrame:
    """Split labelled accounts 60/20/20, stratified by label, and write the splits with all columns."""
    accounts, label_counts = read_training_data(spark, data)
    return write_splits(accounts, label_counts, output, seed)


def write_splits(
    accounts: DataFrame, label_counts: LabelCounts, output: str, seed: int = SEED
) -> DataFrame:
    """Overwrite the ``splits`` table, partitioned by split, and return it."""
    return write_table(
        stratified_split(accounts, label_counts, seed),
        output,
        SPLITS_TABLE,
        partition_by="split",
    )


def prepare_features(
    spark: SparkSession, data: str, output: str, seed: int = SEED
) -> DataFrame:
    """Split labelled accounts, fit preprocessing on the train split only, and write feature vectors for all splits."""
    splits = split_snapshot(spark, data, output, seed)
    train = splits.where("split = 'train'")
    fitted_tables = run_concurrently(
        spark,
        lambda: write_table(
            numeric_statistics(train), f"{output}/preprocessing", STATISTICS_TABLE
        ),
        lambda: write_table(
            vocabulary(train), f"{output}/preprocessing", VOCABULARY_TABLE
        ),
    )
    return write_table(
        model_vectors(splits, *fitted_tables, [ID, "split", LABEL]),
        output,
        "vectors",
        partition_by="split",
    )
