"""Read and validate the inputs shared by several jobs. Each input may be a Parquet table or CSV files."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.operators.lookup import collect_bounded
from accountwatch.operators.ordering import number_rows
from accountwatch.operators.predictions import deduplicate_predictions, with_bands
from accountwatch.operators.uploads import GENERATED_ID_FORMAT, UPLOAD_ID
from accountwatch.schema import (
    BATCH,
    ID,
    LABEL,
    PREDICTION_COLUMNS,
    PROBABILITY,
    REQUIRED_INPUTS,
)
from accountwatch.session import run_concurrently
from accountwatch.sources.readers import is_csv_source, read_source, require_source
from accountwatch.sources.workspace import checkpoint
from accountwatch.validation import (
    InvalidDataError,
    LabelCounts,
    check_training_data,
    require_columns,
)

# Batches are keyed by date, so this limit covers about 270 years of daily batches.
MAX_BATCHES = 100_000

_FILE_POSITION = ("_file", "_block", "_row")


def read_training_data(
    spark: SparkSession, path: str, subject: str = "Training data"
) -> tuple[DataFrame, LabelCounts]:
    """Read labelled accounts, validate them with ``check_training_data``, and return them with their label counts."""
    accounts = read_source(
        spark, path, "account_snapshots", subject, (*REQUIRED_INPUTS, LABEL)
    )
    label_counts = check_training_data(accounts, subject)
    return ensure_account_ids(accounts), label_counts


def read_batches(
    spark: SparkSession, path: str, batch_date: date | None = None
) -> DataFrame:
    """Read the rows to score, dropping any label. A missing date column defaults to ``batch_date`` or today."""
    return ensure_account_ids(
        ensure_batch_date(read_raw_batches(spark, path), batch_date)
    )


def read_raw_batches(
    spark: SparkSession, path: str, stamped: bool = False
) -> DataFrame:
    """Read the rows to score like ``read_batches``, but without generating missing ids or dates."""
    return read_source(
        spark, path, "scoring_batches", "Scoring data", REQUIRED_INPUTS, stamped=stamped
    ).drop(LABEL)


def ensure_batch_date(rows: DataFrame, batch_date: date | None) -> DataFrame:
    """Add the batch date column if it is missing, using ``batch_date`` or today."""
    return (
        rows
        if BATCH in rows.columns
        else rows.withColumn(BATCH, F.lit(batch_date or today()))
    )


def read_predictions(
    spark: SparkSession, path: str, batch_date: date | None = None
) -> DataFrame:
    """Read predictions with risk bands from a scoring job's output, or from a prediction log deduplicated by id."""
    rows = read_source(spark, path, "prediction_log", "Prediction data", required=())
    if "prediction_id" not in rows.columns:
        require_columns(rows.columns, PREDICTION_COLUMNS, "Prediction data")
        return ensure_batch_date(rows, batch_date)
    require_columns(rows.columns, (ID, PROBABILITY, BATCH), "Prediction data")
    return with_bands(checkpoint(deduplicate_predictions(rows)))


def read_drift_report(
    spark: SparkSession, path: str, by: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Read the drift report written by a monitoring job. It must contain the ``by`` columns."""
    require_source(spark, path, "Drift report")
    report = spark.read.parquet(path)
    require_columns(
        report.columns, (*by, "psi_score", "drift_severity"), "Drift report"
    )
    return report


def read_history(
    spark: SparkSession, data: str, batches: str, outcomes: str
) -> list[DataFrame]:
    """Read the retraining inputs: the labelled snapshot, the historical batches and their outcomes."""
    return run_concurrently(
        spark,
        lambda: read_training_data(spark, data)[0],
        lambda: read_source(spark, batches, "scoring_batches", "Batch history"),
        lambda: read_source(spark, outcomes, "account_outcomes", "Outcome history"),
    )


def batch_dates(batches: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order. Raises ``InvalidDataError`` if there are none."""
    dates = collect_bounded(batches.select(BATCH).distinct(), MAX_BATCHES, "batches")[
        BATCH
    ].to_pylist()
    if not dates:
        raise InvalidDataError("Scoring data is empty")
    return sorted(dates)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read upload lines from a table or from raw CSV files. For CSV files, the file name is the ``upload_id``."""
    if not is_csv_source(spark, path, "Upload data"):
        return read_source(spark, path, "upload_lines", "Upload data")
    raw_lines = spark.read.text(path)
    file_names = [unquote(file.rsplit("/", 1)[-1]) for file in raw_lines.inputFiles()]
    if len(set(file_names)) < len(file_names):
        raise InvalidDataError(
            f"Uploads need names of their own, but some in {path} share one"
        )
    numbered = number_rows(
        _with_file_position(raw_lines), _FILE_POSITION[1:], "line_no", ["_file"]
    )
    file_name_expr = "url_decode(replace(substring_index(_file, '/', -1), '+', '%2B'))"
    lines = checkpoint(
        numbered.selectExpr(
            f"{file_name_expr} AS {UPLOAD_ID}", "line_no", "value AS line"
        )
    )

    # Add a blank header for each empty file so that it is reported as empty rather than silently skipped.
    uploads = spark.createDataFrame(pa.table({UPLOAD_ID: file_names}))
    empty_uploads = uploads.join(lines.where("line_no = 1"), UPLOAD_ID, "left_anti")
    return lines.unionByName(
        empty_uploads.selectExpr(UPLOAD_ID, "1L AS line_no", "'' AS line")
    )


def ensure_account_ids(rows: DataFrame) -> DataFrame:
    """Generate sequential account ids in file order if they are missing. ``rows`` must come directly from files."""
    if ID in rows.columns:
        return rows
    numbered = number_rows(_with_file_position(rows), _FILE_POSITION, "_number")
    return numbered.select(
        F.format_string(GENERATED_ID_FORMAT, "_number").alias(ID), "*"
    ).drop(*_FILE_POSITION, "_number")


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def _with_file_position(rows: DataFrame) -> DataFrame:
    """Add file, block and row sort keys. Tasks read file blocks in order, even on retry, so the ordering is stable."""
    position = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return rows.withColumns(dict(zip(_FILE_POSITION, position, strict=True)))
