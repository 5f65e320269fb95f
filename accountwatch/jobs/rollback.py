"""Roll back a bad production model and backfill the affected predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.bands import DEFAULT_BANDS, Bands
from accountwatch.jobs.score import PREDICTIONS_TABLE, PredictionStore
from accountwatch.models.registry import VERSION, Registry
from accountwatch.models.scoring import score_accounts
from accountwatch.operators.lookup import Lookup
from accountwatch.schema import BAND, BATCH, CATEGORICAL_INPUTS, NUMERIC_INPUTS
from accountwatch.sources.progress import ProgressTracker
from accountwatch.sources.readers import require_source
from accountwatch.sources.writers import read_output_table, write_table

PREVIOUS_BAND = "previous_category"


def roll_back_model(
    spark: SparkSession,
    registry: str,
    batches: str,
    output: str,
    version: int,
    since: date,
    medium_threshold: float = DEFAULT_BANDS.medium,
    high_threshold: float = DEFAULT_BANDS.high,
    batch_date: date | None = None,
) -> DataFrame:
    """Restore a stored ``version`` to production, and use it to rescore the batches dated ``since`` or later.

    ``output`` is the scoring job's directory, whose ``predictions`` are backfilled; earlier partitions are untouched.
    If the version does not exist or has no stored model, nothing changes. The rollback is idempotent, so it is safe
    to repeat or resume. Returns all stored predictions with their ``model_version``. Rescored rows also have their
    pre-rollback band in ``previous_category``.
    """
    bands = Bands(medium_threshold, high_threshold)
    require_source(spark, f"{output}/{PREDICTIONS_TABLE}", "Prediction data")
    model_registry = Registry(spark, registry)
    store = PredictionStore(spark, output)
    rows, fingerprints = store.open_source(batches, batch_date)
    restored_at = model_registry.roll_back(version)
    production_model = model_registry.production()
    rescored = score_accounts(
        rows.where(F.col(BATCH) >= since), production_model, bands
    )

    # Back up the previous bands before overwriting any partition, so that they are still available on retry.
    backup_dir = f"{output}/rollbacks"
    rollback_id = f"version-{version}-at-{restored_at:%Y%m%dT%H%M%S%f}-since-{since}"
    join_key = _row_key(rescored)
    stored_predictions = store.read(rescored).where(F.col(BATCH) >= since)
    previous_bands = stored_predictions.groupBy(BATCH, join_key.alias("_key")).agg(
        F.min(BAND).alias(PREVIOUS_BAND)
    )
    progress = ProgressTracker(spark, backup_dir)
    if not progress.is_done(rollback_id, "set aside"):
        write_table(previous_bands, backup_dir, rollback_id)
        progress.record({rollback_id: "set aside"})

    band_lookup = Lookup.of(read_output_table(previous_bands, backup_dir, rollback_id))
    backfilled = band_lookup.join_to(
        rescored.withColumn("_key", join_key), [BATCH, "_key"], "left"
    ).drop("_key")
    store.update(
        backfilled,
        {day: fingerprint for day, fingerprint in fingerprints.items() if day >= since},
        production_model,
        bands,
    )
    return store.read(
        rescored.selectExpr(
            "*", f"bigint(null) AS {VERSION}", f"string(null) AS {PREVIOUS_BAND}"
        )
    )


def _row_key(predictions: DataFrame) -> Column:
    """Return a row's join key within its batch: ``row_id`` if present, else its inputs, which determine its band."""
    if "row_id" in predictions.columns:
        return F.struct("row_id")
    return F.struct(
        *(F.col(name).cast("double").alias(name) for name in NUMERIC_INPUTS),
        *CATEGORICAL_INPUTS,
    )
