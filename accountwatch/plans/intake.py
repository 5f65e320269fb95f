"""Ingestion and validation queries for account data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.features import DERIVED_FEATURES
from accountwatch.jobs import datasets
from accountwatch.operators import profile, tickets
from accountwatch.operators.features import add_features
from accountwatch.operators.uploads import UPLOAD_ID, Uploads
from accountwatch.operators.whatif import STRESSED_INPUTS
from accountwatch.schema import BATCH, CATEGORICAL_INPUTS, ID, INPUTS
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.workspace import new_scratch_path


def upload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all uploaded files into typed account rows, each with a validation status."""
    return _read_uploads(spark, data_dir).parsed()


def upload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file for scoring and report any missing required columns."""
    return _read_uploads(spark, data_dir).scoring_checks()


def training_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file for training: non-empty, complete, and with a binary label in every row."""
    return _read_uploads(spark, data_dir).training_checks()


def upload_column_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk features for each valid upload row, even if its file is missing some input columns."""
    features_df = add_features(_read_uploads(spark, data_dir).completed())
    return features_df.select(
        UPLOAD_ID,
        "line_no",
        "completed_columns",
        *CATEGORICAL_INPUTS,
        *DERIVED_FEATURES
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column in the training snapshot and in each weekly batch."""
    columns = (ID, *INPUTS)
    snapshot_profile_df = profile.profile_missing_values(
        read_table(spark, data_dir, "account_snapshots"), columns
    )
    batch_profile_df = profile.profile_missing_values(
        read_table(spark, data_dir, "scoring_batches"), columns, [BATCH]
    )
    with_source_df = batch_profile_df.withColumn(
        "source", F.col(BATCH).cast("string")
    ).drop(BATCH)
    return snapshot_profile_df.selectExpr("'reference' AS source", "*").unionByName(
        with_source_df
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and value counts per batch, and flag constant or empty inputs."""
    return profile.profile_distinct_values(
        read_table(spark, data_dir, "scoring_batches"), (ID, *INPUTS), [BATCH]
    )


def renewal_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the exported renewal status and the days to renewal."""
    return profile.audit_renewal_status(read_table(spark, data_dir, "scoring_batches"))


def ticket_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the versioned help-desk tickets into ten support metrics per account."""
    return tickets.compute_support_measures(
        read_table(spark, data_dir, "support_tickets")
    )


def account_snapshot_assembly(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 3, 31),
    output: str | None = None,
) -> DataFrame:
    """Build a point-in-time snapshot of the 18 inputs per account from contract history and tickets."""
    output = output or new_scratch_path(spark, "assembly")
    source_paths = (
        table_path(data_dir, table)
        for table in ("account_contracts", "support_tickets")
    )
    return datasets.assemble_batch(spark, *source_paths, output, as_of)


def scoring_batch_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draw a reproducible random sample of snapshot accounts with new IDs for trial scoring."""
    output = output or new_scratch_path(spark, "sample")
    return datasets.draw_trial_batch(
        spark, table_path(data_dir, "account_snapshots"), output
    )


def whatif_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply a stress scenario to a copy of the batches and return its support and usage inputs."""
    output = output or new_scratch_path(spark, "whatif")
    stressed_df = datasets.stress_batches(
        spark, table_path(data_dir, "scoring_batches"), output
    )
    return stressed_df.select("row_id", BATCH, "shifted", *STRESSED_INPUTS)


def _read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads(read_table(spark, data_dir, "upload_lines"))
