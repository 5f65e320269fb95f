"""Write a job's tables to its output directory.

A job overwrites only its own tables, by name. The output directory and everything else in it are left untouched.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.literals import quote_identifier

_log = logging.getLogger(__name__)

# Versioned tables rely on the _SUCCESS marker, which some clusters disable.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    rows: DataFrame, output: str, table: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    return _write_parquet(rows, output, table, partition_by, overwrite="static")


def replace_partitions(
    rows: DataFrame, output: str, table: str, partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and read back the full table."""
    return _write_parquet(rows, output, table, partition_by, overwrite="dynamic")


def write_csv(rows: DataFrame, output: str, table: str) -> None:
    """Overwrite a directory of UTF-8 CSV files with headers. Strings are preserved and nested values become JSON."""
    json_cols = {
        name: F.to_json(quote_identifier(name))
        for name, dtype in rows.dtypes
        if dtype.endswith(">")
    }
    rows.withColumns(json_cols).write.options(**_CSV_OPTIONS).csv(
        f"{output}/{table}", mode="overwrite"
    )
    _log.info("Wrote %s/%s", output, table)


def read_output_table(df: DataFrame, output: str, table: str) -> DataFrame:
    """Read an output table using the schema and column order of ``df``."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(f"{output}/{table}")
        .to(df.schema.toNullable())
    )


def _write_parquet(
    rows: DataFrame, output: str, table: str, partition_by: str | None, overwrite: str
) -> DataFrame:
    writer = rows.write.option("partitionOverwriteMode", overwrite).option(
        _SUCCESS_MARKER_KEY, True
    )
    writer.parquet(f"{output}/{table}", mode="overwrite", partitionBy=partition_by)
    _log.info("Wrote %s/%s", output, table)
    return read_output_table(rows, output, table)
