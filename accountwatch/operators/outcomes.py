"""Matching batches and predictions with the outcomes that become known weeks later."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.dates import is_before_day
from accountwatch.functions.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    classification_metrics,
    confusion_conditions,
)
from accountwatch.operators.correlation import label_correlations
from accountwatch.operators.features import null_non_finite
from accountwatch.operators.ordering import latest_per_key
from accountwatch.operators.roc import roc_auc
from accountwatch.schema import BATCH, ID, INPUTS, LABEL, NUMERIC_INPUTS, PROBABILITY

# Of two outcomes for one account and week, the one with the greater of these stands.
OUTCOME_ORDER = ("recorded_at", "outcome_id")


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The last label of each account and week. A last outcome without a label withdraws the earlier ones."""
    last = latest_per_key(
        outcomes.where(f"{ID} IS NOT NULL"), [ID, BATCH], OUTCOME_ORDER
    )
    return last.where(f"{LABEL} IS NOT NULL").select(ID, BATCH, LABEL)


def build_labelled_examples(
    batches: DataFrame, outcomes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Each account's last row of a week with that week's outcome, using only what was known when ``as_of`` began."""
    if as_of is not None:
        batches = batches.where(is_before_day("received_at", as_of))
        outcomes = outcomes.where(is_before_day("recorded_at", as_of))
    named = batches.where(f"{ID} IS NOT NULL").select(
        ID, BATCH, "received_at", "row_id", *INPUTS
    )
    examples = latest_per_key(named, [ID, BATCH], ["received_at", "row_id"]).join(
        get_latest_outcomes(outcomes), [ID, BATCH]
    )
    return null_non_finite(examples.drop("received_at"))


def build_training_set_as_of(
    snapshot: DataFrame, batches: DataFrame, outcomes: DataFrame, day: date
) -> DataFrame:
    """All there is to train on when a day begins: the labelled snapshot and the examples known by then."""
    columns = [ID, *INPUTS, LABEL]
    return snapshot.select(columns).unionByName(
        build_labelled_examples(batches, outcomes, day).select(columns)
    )


def compute_weekly_model_quality(
    standing: DataFrame, outcomes: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """How good each week's standing predictions proved to be, among the accounts that have an outcome."""
    judged = standing.select(ID, BATCH, PROBABILITY).join(
        get_latest_outcomes(outcomes), [ID, BATCH], "left"
    )
    # Accounts without an outcome are only counted. Giving them one score lets them be summed before the shuffle.
    judged = judged.withColumn(
        PROBABILITY, F.expr(f"if({LABEL} IS NULL, 0D, {PROBABILITY})")
    )
    counts = roc_auc(
        judged, [BATCH], {"predicted": "true", **confusion_conditions(threshold)}
    )
    metrics = counts.withColumns(classification_metrics())
    return metrics.select(
        BATCH, "predicted", *CONFUSION_CELLS, "precision", "recall", "f1", "roc_auc"
    )


def compute_concept_drift(snapshot: DataFrame, examples: DataFrame) -> DataFrame:
    """Each numeric input's correlation with the real outcomes of each week, next to that in the training data."""
    trained = label_correlations(snapshot, NUMERIC_INPUTS).selectExpr(
        "feature", "correlation AS trained"
    )
    weekly = label_correlations(examples, NUMERIC_INPUTS, [BATCH]).join(
        trained, "feature", "left"
    )
    return weekly.select(
        BATCH,
        "feature",
        "pairs",
        F.round("correlation", 9).alias("current_correlation"),
        F.round("trained", 9).alias("reference_correlation"),
    )
