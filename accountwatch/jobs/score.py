"""Score weekly batches and uploaded files with the production model."""

from collections.abc import Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.bands import DEFAULT_BANDS, Bands
from accountwatch.jobs.inputs import (
    MAX_BATCHES,
    ensure_batch_date,
    read_raw_batches,
    read_upload_lines,
    today,
    ensure_account_ids,
)
from accountwatch.models.model import RiskModel
from accountwatch.models.registry import VERSION, Registry
from accountwatch.models.scoring import score_accounts
from accountwatch.operators.lookup import collect_bounded
from accountwatch.operators.uploads import UPLOAD_ID, Uploads
from accountwatch.schema import BATCH, COUNT_INPUTS
from accountwatch.session import run_concurrently
from accountwatch.sources.progress import ProgressTracker
from accountwatch.sources.readers import FILE_FINGERPRINT, compute_source_digest
from accountwatch.sources.workspace import checkpoint
from accountwatch.sources.writers import (
    read_output_table,
    replace_partitions,
    write_table,
)
from accountwatch.validation import InvalidDataError

PREDICTIONS_TABLE = "predictions"
BATCHES_PER_COMMIT = 13


def score_batches(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    medium_threshold: float = DEFAULT_BANDS.medium,
    high_threshold: float = DEFAULT_BANDS.high,
    batch_date: date | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
) -> DataFrame:
    """Score rows with the production model at ``model``, and write ``predictions`` partitioned by ``batch_date``.

    Scoring is incremental: only batches whose files, model or thresholds changed are scored, and only their partitions
    are overwritten. Batches are committed in chunks, so an interrupted run can resume. A missing date column defaults
    to ``batch_date``, or to the date the files were first scored. Returns the stored predictions.
    """
    bands = Bands(medium_threshold, high_threshold)
    store = PredictionStore(spark, output)
    (batches, fingerprints), production_model = run_concurrently(
        spark,
        lambda: store.open_source(source, batch_date),
        Registry(spark, model).production,
    )
    predictions = score_accounts(batches, production_model, bands)
    store.update(predictions, fingerprints, production_model, bands, batches_per_commit)
    return store.read(predictions)


def score_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    medium_threshold: float = DEFAULT_BANDS.medium,
    high_threshold: float = DEFAULT_BANDS.high,
) -> DataFrame:
    """Score uploaded CSV files, each read by its own header, into ``upload_predictions`` in order of upload and line.

    Each prediction is stored with its inputs and its file's further columns. A bad file or line stops no other:
    empty files and those that lack inputs are listed in ``rejected_files``, and the bad lines of accepted files in
    ``quarantine``. A run replaces all three tables, and returns the predictions.
    """
    bands = Bands(medium_threshold, high_threshold)
    uploads, production_model = run_concurrently(
        spark,
        lambda: Uploads(read_upload_lines(spark, source)),
        Registry(spark, model).production,
    )
    scored = checkpoint(score_accounts(uploads.accepted(), production_model, bands))

    key_columns = [UPLOAD_ID, "line_no"]
    rejected = uploads.scoring_checks().where("verdict <> 'ok'")
    quarantined = scored.where("status <> 'ok'").selectExpr(
        *key_columns, "status AS reason", "line"
    )
    # Range partitioning splits large uploads and combines small ones, and still allows file skipping by upload.
    predictions = (
        scored.where("status = 'ok'").drop("status", "line").orderBy(*key_columns)
    )
    stored_predictions, *_ = run_concurrently(
        spark,
        lambda: write_table(predictions, output, "upload_predictions"),
        lambda: write_table(rejected, output, "rejected_files"),
        lambda: write_table(quarantined, output, "quarantine"),
    )
    return stored_predictions


class PredictionStore:
    """Manages an output directory's ``predictions`` table, tracking each batch's source files, model and thresholds."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._output = output
        self._progress = ProgressTracker(spark, f"{output}/{PREDICTIONS_TABLE}")
        self._choices: dict[str, str] = {}

    def open_source(
        self, source: str, batch_date: date | None
    ) -> tuple[DataFrame, dict[date, str]]:
        """Return the rows to score, with dates and ids, and a fingerprint of each batch's files. Writes nothing."""
        rows = read_raw_batches(self._spark, source, stamped=True)
        if BATCH not in rows.columns and batch_date is None:
            progress_key = f"date of {compute_source_digest(self._spark, source)}"
            self._choices[progress_key] = self._progress.recalled(progress_key) or str(
                today()
            )
            batch_date = date.fromisoformat(self._choices[progress_key])
        batches = ensure_batch_date(rows, batch_date)
        fingerprints = _batch_fingerprints(batches)
        return (
            ensure_account_ids(batches).drop("received_at", FILE_FINGERPRINT),
            fingerprints,
        )

    def update(
        self,
        predictions: DataFrame,
        fingerprints: Mapping[date, str],
        model: RiskModel,
        bands: Bands,
        batches_per_commit: int = BATCHES_PER_COMMIT,
    ) -> None:
        """Write the batches in ``fingerprints`` with their ``model_version``, skipping those already up to date."""
        if any(
            dtype == "double"
            for name, dtype in predictions.dtypes
            if name in COUNT_INPUTS
        ):
            self._choices["counts"] = "fractional"
        self._progress.record(self._choices)

        rows = predictions.withColumn(VERSION, F.lit(model.version).cast("bigint"))
        scoring_signature = f"{model.version} {model.fingerprint()} {bands}"
        signatures = {
            day: f"{fingerprint} {scoring_signature}"
            for day, fingerprint in fingerprints.items()
        }
        pending_dates = [
            day
            for day in sorted(signatures)
            if not self._progress.is_done(str(day), signatures[day])
        ]
        for commit_dates in batched(pending_dates, batches_per_commit):
            self._progress.forget(map(str, commit_dates))
            replace_partitions(
                rows.where(F.col(BATCH).isin(*commit_dates)),
                self._output,
                PREDICTIONS_TABLE,
                BATCH,
            )
            self._progress.record({str(day): signatures[day] for day in commit_dates})

    def read(self, template: DataFrame) -> DataFrame:
        """Read all predictions with the schema of ``template``. Counts are doubles once any batch had fractional ones."""
        if self._progress.is_done("counts", "fractional"):
            template = template.withColumns(
                {name: F.col(name).cast("double") for name in COUNT_INPUTS}
            )
        return read_output_table(template, self._output, PREDICTIONS_TABLE)


def _batch_fingerprints(batches: DataFrame) -> dict[date, str]:
    """Return a digest of each batch's file names, sizes and modification times. Reads only the date column."""
    file_row_counts = batches.groupBy(BATCH, FILE_FINGERPRINT).count()
    digest = F.expr(f"sum(count) || ':' || hex(bit_xor({FILE_FINGERPRINT})) AS digest")
    digests = collect_bounded(
        file_row_counts.groupBy(BATCH).agg(digest), MAX_BATCHES, "batches"
    )
    if not digests:
        raise InvalidDataError("Scoring data is empty")
    if digests[BATCH].null_count:
        raise InvalidDataError(f"Scoring data has rows without a {BATCH}")
    return dict(
        zip(digests[BATCH].to_pylist(), digests["digest"].to_pylist(), strict=True)
    )
