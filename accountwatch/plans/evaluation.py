"""Evaluation queries for candidate models, the production model and logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.functions.metrics import CONFUSION_CELLS
from accountwatch.jobs.evaluate import evaluate_holdout, rank_inputs
from accountwatch.jobs.promote import promote_champion
from accountwatch.models.registry import Registry
from accountwatch.models.scoring import add_probability
from accountwatch.operators import calibration, evaluation, roc
from accountwatch.operators.evaluation import MODEL, MODEL_AND_SPLIT
from accountwatch.operators.outcomes import compute_weekly_model_quality
from accountwatch.operators.predictions import get_latest_predictions
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.workspace import new_scratch_path


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics per candidate model and split at the default threshold."""
    return evaluation.metrics_at(_read_holdout_scores(spark, data_dir), MODEL_AND_SPLIT)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate model's validation confusion counts and metrics at all 161 thresholds."""
    sweep_df = evaluation.sweep_thresholds(
        _read_holdout_scores(spark, data_dir), ["validation"]
    )
    metric_exprs = _alias_validation_columns(
        *CONFUSION_CELLS, "accuracy", "precision", "recall", "f1"
    )
    return sweep_df.selectExpr(MODEL, "step", "threshold", *metric_exprs)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises validation F1 for each candidate model."""
    best_df = evaluation.best_thresholds(
        evaluation.sweep_thresholds(
            _read_holdout_scores(spark, data_dir), ["validation"]
        )
    )
    return best_df.selectExpr(
        MODEL, "threshold", *_alias_validation_columns("precision", "recall", "f1")
    )


def cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each candidate model's minimum-cost threshold, subject to the team's capacity limit."""
    return evaluation.min_cost_thresholds(
        evaluation.sweep_thresholds(_read_holdout_scores(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate model's confusion matrix per split at its tuned threshold."""
    return evaluation.tuned_confusion_matrix(_read_holdout_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str, pair_type: str = "bigint") -> DataFrame:
    """Compute exact ROC-AUC per candidate model and split, with concordant and tied pair counts."""
    overflow_error = "raise_error('From billions of rows a group, the pair counts need pair_type decimal(38, 0)')"
    pair_count_exprs = (
        f"nvl(try_cast({name} AS {pair_type}), {overflow_error}) AS {name}"
        for name in ("won_pairs", "tied_pairs")
    )
    auc_df = roc.roc_auc(_read_holdout_scores(spark, data_dir), MODEL_AND_SPLIT)
    return auc_df.selectExpr(
        *MODEL_AND_SPLIT, "positives", "negatives", *pair_count_exprs, "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per candidate model and split to within 0.002."""
    return roc.estimated_roc_auc(
        _read_holdout_scores(spark, data_dir), MODEL_AND_SPLIT
    ).withColumnRenamed("roc_auc", "auc_estimate")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points for each candidate model and split."""
    return roc.roc_points(_read_holdout_scores(spark, data_dir), MODEL_AND_SPLIT).drop(
        "positives", "negatives"
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate models at their tuned thresholds to select the champion."""
    return evaluation.scorecard(_read_holdout_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate model's predicted probabilities with the observed high-risk rate in ten bins."""
    return calibration.calibration_bins(_read_holdout_scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic recalibration for each candidate model and report its effect on the test Brier score."""
    return calibration.recalibration_effect(_read_holdout_scores(spark, data_dir))


def model_quality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each week's latest predictions against observed outcomes."""
    latest_predictions_df = get_latest_predictions(
        read_table(spark, data_dir, "prediction_log")
    )
    return compute_weekly_model_quality(
        latest_predictions_df, read_table(spark, data_dir, "account_outcomes")
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's flag and error rates by region, segment and contract type."""
    model = Registry(spark, data_dir).production()
    scored_df = add_probability(read_table(spark, data_dir, "account_snapshots"), model)
    return evaluation.error_rates_by_group(
        scored_df, ("region", "customer_segment", "contract_type"), model.threshold
    )


def holdout_evaluation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the production model on the labelled accounts at its stored threshold."""
    output = output or new_scratch_path(spark, "evaluation")
    return evaluate_holdout(
        spark, data_dir, table_path(data_dir, "account_snapshots"), output
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the 18 inputs by the drop in the production model's ROC-AUC when each is permuted."""
    output = output or new_scratch_path(spark, "importance")
    return rank_inputs(
        spark, data_dir, table_path(data_dir, "account_snapshots"), output
    )


def model_promotion_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote the champion from the holdout scores into a copy of the registry and return that copy."""
    output = output or new_scratch_path(spark, "promotion")
    registry = Registry(spark, data_dir).copy_to(f"{output}/registry")
    scores_path = table_path(data_dir, "holdout_scores")
    return promote_champion(
        spark, scores_path, registry.folder, output, run_id=scores_path
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _alias_validation_columns(*names: str) -> list[str]:
    return [f"validation_{name} AS {name}" for name in names]
