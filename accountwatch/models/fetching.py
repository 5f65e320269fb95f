"""Collect fitted models to the driver. Their size is checked first because they are broadcast for scoring."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from accountwatch.operators.lookup import size_in_bytes
from accountwatch.session import run_concurrently

MAX_BYTES_SETTING = "spark.accountwatch.maxModelBytes"

# Enough for 260 full trees of depth 14.
DEFAULT_MAX_BYTES = 512 * 1024 * 1024


def fetch_model_parts(*dfs: DataFrame) -> list[pa.Table]:
    """Collect term or node DataFrames as Arrow tables, raising if their total size exceeds the session's limit."""
    spark = dfs[0].sparkSession
    check_model_size(
        spark, sum(run_concurrently(spark, *(partial(size_in_bytes, df) for df in dfs)))
    )
    return run_concurrently(spark, *(df.toArrow for df in dfs))


def check_model_size(spark: SparkSession, size_bytes: int) -> None:
    """Raise ``ValueError`` if ``size_bytes`` exceeds the session's model size limit."""
    max_bytes = int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    if size_bytes > max_bytes:
        raise ValueError(
            f"The models take {size_bytes} bytes, but {MAX_BYTES_SETTING} is {max_bytes}"
        )
