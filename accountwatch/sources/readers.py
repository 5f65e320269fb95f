"""Read Parquet tables and CSV files using their declared schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.csv import (
    has_unclosed_quote,
    parse_number,
    null_if_missing,
    has_valid_quoting,
)
from accountwatch.functions.numeric import finite
from accountwatch.schema import COUNT_INPUTS, ID, TABLES, to_ddl
from accountwatch.session import configure_codegen_limit
from accountwatch.sources import files
from accountwatch.validation import InvalidDataError, require_columns

# Column holding a hash of the path, size and modification time of each row's source file.
FILE_FINGERPRINT = "_file_stamp"

_FINGERPRINT_SQL = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_PARQUET_MAGIC = b"PAR1"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    # Fail on a file whose header differs from the first file's instead of reading it by position.
    "enforceSchema": False,
    # With the default, a quoted empty string is indistinguishable from a missing value.
    "nullValue": "\0",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a trusted table without schema inference or validation, so no Spark job is triggered."""
    return spark.read.schema(to_ddl(TABLES[table])).parquet(table_path(data_dir, table))


def read_source(
    spark: SparkSession,
    path: str,
    table: str,
    dataset_name: str,
    required: Sequence[str] | None = None,
    whole_counts: bool = False,
    stamped: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV input and cast it to the schema of ``table``, adding ``FILE_FINGERPRINT`` if ``stamped``.

    Raises an error naming ``dataset_name`` if the source is missing or empty, required columns (by default all
    declared ones) are missing, or a quoted CSV field is never closed. Undeclared columns pass through unchanged. A
    value that cannot be cast fails the action that reads it. The models accept any number, so count features that are
    not stored as integers are read as doubles unless ``whole_counts`` is set.
    """
    configure_codegen_limit(spark)
    column_types = TABLES[table]
    is_csv = is_csv_source(spark, path, dataset_name)
    scans = (
        _build_csv_scans(spark, path, dataset_name)
        if is_csv
        else [spark.read.parquet(path)]
    )
    if not scans[0].columns:
        raise InvalidDataError(f"{dataset_name} is empty: {path}")
    require_columns(
        scans[0].columns,
        tuple(column_types) if required is None else required,
        dataset_name,
    )

    if stamped:
        scans = [
            scan.withColumn(FILE_FINGERPRINT, F.expr(_FINGERPRINT_SQL))
            for scan in scans
        ]
    df = reduce(lambda left, right: left.union(right), scans)
    if is_csv:
        string_cols = (
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in column_types and name != ID
        )
        df = df.withColumns({name: null_if_missing(name) for name in string_cols})
    return _cast_to_schema(
        df, column_types, fractional=() if whole_counts else COUNT_INPUTS
    )


def compute_source_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of file paths, sizes and modification times that changes when a file is added or replaced."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        f"count(*) || ':' || hex(nvl(bit_xor({_FINGERPRINT_SQL}), 0))"
    ).first()[0]


def require_source(spark: SparkSession, path: str, dataset_name: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches the path."""
    if not files.glob_exists(spark, path):
        raise FileNotFoundError(f"{dataset_name} does not exist: {path}")


def is_csv_source(spark: SparkSession, path: str, dataset_name: str) -> bool:
    """Return whether the source is CSV rather than Parquet, based on one data file. Raises if there are none."""
    file = files.find_data_file(spark, path)
    if file is None:
        require_source(spark, path, dataset_name)
        raise InvalidDataError(f"{dataset_name} is empty: {path}")
    return (
        not file.endswith(".parquet")
        and files.read_first_bytes(spark, file, len(_PARQUET_MAGIC)) != _PARQUET_MAGIC
    )


def _build_csv_scans(
    spark: SparkSession, path: str, dataset_name: str
) -> list[DataFrame]:
    """Read all columns as strings. Files with multiline fields are not splittable, so they get a separate scan."""
    multiline_files = _find_multiline_files(spark, path, dataset_name)
    df = spark.read.options(**_CSV_OPTIONS, multiLine=bool(multiline_files)).csv(path)
    if not multiline_files:
        return [df]
    is_multiline = F.col("_metadata.file_path").isin(multiline_files)
    splittable_df = spark.read.options(**_CSV_OPTIONS).schema(df.schema).csv(path)
    return [splittable_df.where(~is_multiline), df.where(is_multiline)]


def _find_multiline_files(
    spark: SparkSession, path: str, dataset_name: str
) -> list[str]:
    """Return files with multiline quoted fields. Raises on an unclosed field, which would consume subsequent rows."""
    quoted = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start", "value"
    )
    quoted = quoted.where(F.col("value").contains('"'))
    paths = [
        row.file
        for row in quoted.where(has_unclosed_quote("value"))
        .select("file")
        .distinct()
        .collect()
    ]
    if not paths:
        return []

    parity = """(length(value) - length(replace(value, '"'))) % 2 AS toggles"""
    lines = quoted.where(F.col("file").isin(paths)).selectExpr(
        "*", "monotonically_increasing_id() AS line", parity
    )
    in_quotes = "sum(toggles) OVER (PARTITION BY file ORDER BY file_block_start, line) % 2 AS still_open"
    balanced_line = (
        """if(still_open <> toggles, '"', '') || value || if(still_open = 1, '"', '')"""
    )
    valid = F.bool_and(has_valid_quoting(balanced_line)) & (F.sum("toggles") % 2 == 0)
    if (
        invalid := lines.selectExpr("*", in_quotes)
        .groupBy("file")
        .agg(valid.alias("sound"))
        .where("NOT sound")
        .first()
    ):
        raise InvalidDataError(
            f"{dataset_name} has a quoted field that is not properly closed: {invalid.file}"
        )
    return paths


def _cast_to_schema(
    df: DataFrame, column_types: Mapping[str, str], fractional: Sequence[str]
) -> DataFrame:
    """Cast columns whose type differs from the declared type.

    Count columns are cast via double, since exports may write 3 as '3.0', and those in ``fractional`` remain doubles.
    Counts stored as bigint are left unchanged.
    """
    mismatched = (
        (name, dtype)
        for name, dtype in df.dtypes
        if column_types.get(name, dtype) != dtype
    )
    to_cast = {
        name: dtype
        for name, dtype in mismatched
        if (dtype, column_types[name]) != ("bigint", "int")
    }
    if not to_cast:
        return df
    count_cols = [name for name in to_cast if column_types[name] == "int"]
    target_types = {**column_types, **dict.fromkeys(count_cols, "double")}
    typed = df.withColumns(
        {
            name: _cast_or_fail(name, dtype, target_types[name])
            for name, dtype in to_cast.items()
        }
    )
    return typed.withColumns(
        {
            name: (finite if name in fractional else _cast_to_integer)(name)
            for name in count_cols
        }
    )


def _cast_or_fail(name: str, from_type: str, to_type: str) -> Column:
    value = (
        parse_number(name)
        if (from_type, to_type) == ("string", "double")
        else F.col(name).try_cast(to_type)
    )
    expected = "a number" if to_type == "double" else f"of type {to_type}"
    return F.when(
        F.col(name).isNotNull(),
        F.coalesce(value, F.expr(_raise_error_sql(name, expected))),
    )


def _cast_to_integer(name: str) -> Column:
    """Cast to int, mapping NaN and infinity to null and raising on fractional or out-of-range values."""
    return F.expr(
        f"""CASE WHEN rint({name}) = {name} AND abs({name}) < {2**31} THEN int({name})
                 WHEN abs({name}) < double('inf') THEN {_raise_error_sql(name, "a whole number")} END"""
    )


def _raise_error_sql(name: str, expected: str) -> str:
    return f"raise_error('{name} must be {expected}, but holds: ' || string({name}))"
