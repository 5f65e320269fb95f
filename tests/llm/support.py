"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Ünï cödé ΟΔΟΣ İstanbul 東京 😀",
    "a\x00b\u00a0c\u2003d\x1ce\u0085f",
]

# Intermediate column names used by the operators, plus names that need escaping in SQL.
CLASHING_NAMES = (
    "row",
    "document",
    "origin",
    "draw",
    "arc",
    "lane",
    "rank",
    "node",
    "lines",
    "count",
    "a.b",
    "`",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vo",
    "ne",
    "di",
    "pe",
    "gor",
    "ul",
    "bé",
    "zi",
    "wan",
    "of",
)
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [20, 1, 2])[0] for word in words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_preserved(records: list[dict]) -> None:
    assert records
    assert {record[name] for record in records for name in CLASHING_NAMES} == {"mine"}


def to_utf8_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
