"""Refit the logistic regression model on a schedule."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.jobs.inputs import batch_dates, read_history
from accountwatch.models.preprocessing import Preprocessing
from accountwatch.models.registry import Registry
from accountwatch.models.scoring import add_probability
from accountwatch.models.training import LOGISTIC_REGRESSION, Candidate, fit_candidates
from accountwatch.operators.outcomes import build_training_set_as_of
from accountwatch.schema import BATCH, PROBABILITY
from accountwatch.session import run_concurrently
from accountwatch.sources import files
from accountwatch.sources.workspace import checkpoint
from accountwatch.sources.writers import write_table
from accountwatch.validation import check_training_data


def refit_on_schedule(
    spark: SparkSession,
    data: str,
    batches: str,
    outcomes: str,
    output: str,
    every_days: int = 28,
    candidate: Candidate = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Refit at fixed intervals from the first batch date, and score each batch with the latest model as of its date.

    Each fit uses the snapshot and all outcomes known at the start of its day. It is saved to ``models/<date>`` and
    reused, so a restart or a later run fits only the missing models. Returns the stored ``probabilities``.
    """
    if every_days < 1:
        raise ValueError(f"Refits must be at least a day apart, not {every_days} days")
    snapshot, batch_history, outcome_history = read_history(
        spark, data, batches, outcomes
    )
    dates = batch_dates(batch_history)
    interval = timedelta(days=every_days)
    refit_dates = sorted(
        {dates[0] + (day - dates[0]) // interval * interval for day in dates}
    )

    def score_period(refit_date: date) -> DataFrame:
        registry = Registry(spark, f"{output}/models/{refit_date}")
        metadata_path = f"{registry.folder}/fit.json"
        if not files.exists(spark, metadata_path):
            train = checkpoint(
                build_training_set_as_of(
                    snapshot, batch_history, outcome_history, refit_date
                )
            )
            label_counts = check_training_data(train)
            registry.save_only(
                fit_candidates(
                    train, label_counts, Preprocessing.fit(train).terms, [candidate]
                )[candidate.name]
            )
            files.write_json(spark, metadata_path, {"training_rows": label_counts.rows})
        period_batches = batch_history.where(
            (F.col(BATCH) >= refit_date) & (F.col(BATCH) < refit_date + interval)
        )
        return add_probability(period_batches, registry.production()).select(
            "row_id",
            F.lit(refit_date).alias("fitted_on"),
            F.lit(files.read_json(spark, metadata_path)["training_rows"])
            .cast("bigint")
            .alias("training_rows"),
            PROBABILITY,
        )

    scored_periods = run_concurrently(
        spark, *(partial(score_period, day) for day in refit_dates)
    )
    return write_table(
        reduce(lambda left, right: left.unionByName(right), scored_periods),
        output,
        "probabilities",
    )
