"""Build small DataFrames from Python records, such as model terms or job decisions."""

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accountwatch.schema import to_ddl


def records_to_dataframe(
    spark: SparkSession, records: list[dict[str, Any]], types: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame, with missing fields as null. Uses Arrow to avoid needing a Python worker."""
    schema = StructType.fromDDL(to_ddl(types))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
