"""Evaluate the production model on labelled accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.metrics import CONFUSION_CELLS
from accountwatch.jobs.inputs import read_training_data
from accountwatch.models.importance import REPEATS, SEED, permutation_importance
from accountwatch.models.registry import Registry
from accountwatch.models.scoring import add_probability
from accountwatch.operators.evaluation import confusion_matrix, metrics_on_curve
from accountwatch.operators.lookup import materialise
from accountwatch.operators.roc import roc_points
from accountwatch.schema import METRICS
from accountwatch.session import run_concurrently
from accountwatch.sources import files
from accountwatch.sources.writers import write_table
from accountwatch.validation import require_probability

HOLDOUT_METRICS = "holdout_metrics.json"


def evaluate_holdout(
    spark: SparkSession,
    model: str,
    data: str,
    output: str,
    threshold: float | None = None,
) -> DataFrame:
    """Evaluate the production model in the ``model`` directory on labelled accounts, without refitting.

    ``threshold`` defaults to the model's saved decision threshold, or 0.5 if it has none. Writes the metrics as JSON,
    the confusion matrix and the ROC curve, and returns the metrics as a single row.
    """
    if threshold is not None:
        require_probability(threshold, "The decision threshold")
    production_model, (accounts, _) = run_concurrently(
        spark,
        Registry(spark, model).production,
        lambda: read_training_data(spark, data, "Evaluation data"),
    )
    threshold = float(production_model.threshold if threshold is None else threshold)
    keys = ["model_version"]
    scores = add_probability(accounts, production_model).withColumn(
        "model_version", F.lit(production_model.version).cast("bigint")
    )
    roc_curve = write_table(roc_points(scores, keys), output, "roc_curve")

    curve_metrics = metrics_on_curve(roc_curve, keys, threshold)
    metrics = materialise(
        curve_metrics.select(
            *keys, F.lit(threshold).alias("threshold"), *CONFUSION_CELLS, *METRICS
        )
    )
    files.write_json(spark, f"{output}/{HOLDOUT_METRICS}", metrics.first().asDict())
    write_table(confusion_matrix(metrics, keys), output, "confusion_matrix")
    return metrics


def rank_inputs(
    spark: SparkSession,
    model: str,
    data: str,
    output: str,
    repeats: int = REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Rank the production model's inputs by permutation importance (ROC-AUC drop) and write ``input_importance``."""
    production_model, (accounts, _) = run_concurrently(
        spark,
        Registry(spark, model).production,
        lambda: read_training_data(spark, data, "Evaluation data"),
    )
    return write_table(
        permutation_importance(accounts, production_model, repeats, seed),
        output,
        "input_importance",
    )
