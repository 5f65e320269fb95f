"""Unpivot columns into (feature_no, value) rows so that a single aggregation covers all of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.literals import quote_identifier, sql_text
from accountwatch.functions.numeric import finite

FEATURE_NO = "feature_no"


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, column index and ``value``; NaN and infinite values become null."""
    values = ", ".join(f"double({quote_identifier(name)})" for name in columns)
    unpivoted = df.selectExpr(
        *id_columns, f"posexplode(array({values})) AS ({FEATURE_NO}, value)"
    )
    return unpivoted.withColumn("value", finite("value"))


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, column index and the string value as ``category``."""
    values = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    return df.selectExpr(
        *id_columns, f"posexplode(array({values})) AS ({FEATURE_NO}, category)"
    )


def feature_name(columns: Sequence[str]) -> Column:
    """Map ``feature_no`` to its column name. Indices are cheaper to hash, so names are added after aggregation."""
    return F.expr(f"array({', '.join(map(sql_text, columns))})[{FEATURE_NO}]")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown cannot copy it and its dependencies into a filter."""
    return F.explode(F.array(expr))
