"""Run training, evaluation, scoring and monitoring as one resumable pipeline."""

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.jobs.evaluate import HOLDOUT_METRICS, evaluate_holdout
from accountwatch.jobs.inputs import read_raw_batches, today
from accountwatch.jobs.monitor import SUMMARY_TABLE, monitor_drift
from accountwatch.jobs.prepare import SPLITS_TABLE
from accountwatch.jobs.promote import CHAMPION_METRICS
from accountwatch.jobs.score import PREDICTIONS_TABLE, score_batches
from accountwatch.jobs.train import DEFAULT_EXPERIMENT, train_and_promote
from accountwatch.models.training import CANDIDATES, Candidate
from accountwatch.operators.predictions import compute_scoring_kpis
from accountwatch.schema import BATCH
from accountwatch.sources import files
from accountwatch.sources.progress import ProgressTracker
from accountwatch.sources.readers import require_source, compute_source_digest

_log = logging.getLogger(__name__)


def run_cycle(
    spark: SparkSession,
    data: str,
    batches: str,
    output: str,
    experiment: str = DEFAULT_EXPERIMENT,
    registry: str | None = None,
    batch_date: date | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Train and promote a model, evaluate it on the test split, score the batches, and monitor them for drift.

    Each stage reads the persisted output of earlier stages. Rerunning with the same ``output`` resumes at the first
    stage that is incomplete or whose input files have changed. A new batch therefore triggers scoring and monitoring,
    while only new training data promotes another model. Returns one row of KPIs per batch.
    """
    # Fail fast on invalid batches before training starts.
    read_raw_batches(spark, batches)
    require_source(spark, data, "Training data")
    data_digest = compute_source_digest(spark, data)
    batches_digest = compute_source_digest(spark, batches)
    training_dir, evaluation_dir, scoring_dir, monitoring_dir = (
        f"{output}/{stage}"
        for stage in ("training", "evaluation", "scoring", "monitoring")
    )
    registry = registry or f"{output}/registry"
    train_path, test_path = (
        f"{training_dir}/{SPLITS_TABLE}/split={split}" for split in ("train", "test")
    )
    predictions_path = f"{scoring_dir}/{PREDICTIONS_TABLE}"
    run_id = (
        "cycle-" + hashlib.sha256(f"{output}\n{data_digest}".encode()).hexdigest()[:16]
    )

    progress = ProgressTracker(spark, output)
    run_date = batch_date or date.fromisoformat(
        progress.pinned(f"date of {batches_digest}", str(today()))
    )
    batches_signature = f"{batches_digest} {run_date}"

    # Each stage has an input signature. If it changes, that stage and all downstream stages are rerun.
    train = partial(
        train_and_promote,
        spark,
        data,
        training_dir,
        experiment,
        registry,
        run_id,
        candidates,
    )
    stages = (
        ("training", data_digest, train),
        (
            "evaluation",
            data_digest,
            lambda: evaluate_holdout(spark, registry, test_path, evaluation_dir),
        ),
        (
            "scoring",
            batches_signature,
            lambda: score_batches(
                spark, batches, scoring_dir, registry, batch_date=run_date
            ),
        ),
        (
            "monitoring",
            batches_signature,
            lambda: monitor_drift(
                spark, train_path, batches, predictions_path, monitoring_dir, run_date
            ),
        ),
    )
    for index, (name, signature, run_stage) in enumerate(stages):
        if progress.is_done(name, signature):
            _log.info("Stage %s is finished already", name)
            continue
        progress.forget(stage_name for stage_name, _, _ in stages[index:])
        run_stage()
        progress.record({name: signature})

    holdout_metrics = files.read_json(spark, f"{evaluation_dir}/{HOLDOUT_METRICS}")
    kpis = compute_scoring_kpis(spark.read.parquet(predictions_path))
    return kpis.join(
        spark.read.parquet(f"{monitoring_dir}/{SUMMARY_TABLE}"), BATCH
    ).select(
        BATCH,
        F.lit(
            files.read_json(spark, f"{training_dir}/{CHAMPION_METRICS}")["best_model"]
        ).alias("champion"),
        F.lit(holdout_metrics["f1"]).alias("holdout_f1"),
        F.lit(holdout_metrics["roc_auc"]).alias("holdout_roc_auc"),
        F.col("accounts_scored").alias("scored_rows"),
        "high_risk",
        "mean_probability",
        "reference_rows",
        "max_psi",
        "drift_status",
    )
