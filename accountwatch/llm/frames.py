"""DataFrame helpers for passing input rows through an operator without column name collisions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, which replace input columns of the same name."""
    input_cols = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return packed.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def document_key() -> Column:
    """Build a document join key that sorts by ``doc_id``. The key is never null, so rows with a null ID still join."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def integer_table(
    spark: SparkSession, rows: Iterable[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of bigint columns from a single literal, without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), separators=(",", ":"))), "array<array<bigint>>"
    )
    values = spark.range(0, 1, numPartitions=1).select(F.explode(parsed).alias("value"))
    return values.select(
        *(F.col("value")[i].alias(name) for i, name in enumerate(columns))
    )
