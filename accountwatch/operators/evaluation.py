"""Model evaluation on scored, labelled rows: metrics, threshold tuning, the scorecard and error rates by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.literals import sql_double
from accountwatch.functions.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    METRIC_DECIMALS,
    classification_metrics,
    confusion_conditions,
    round_metrics,
)
from accountwatch.operators.category_drift import unpivot_categories
from accountwatch.operators.histograms import counts_from_thresholds
from accountwatch.operators.ordering import rank_summary, top_rows
from accountwatch.operators.reshape import FEATURE_NO, feature_name
from accountwatch.operators.roc import area_under_points, roc_auc
from accountwatch.schema import LABEL, METRICS, PROBABILITY, STORED_METRICS

MODEL = "model_name"
MODEL_AND_SPLIT = (MODEL, "split")
HELD_OUT = ("validation", "test")

# Candidate decision thresholds, in thousandths: 0.10 to 0.90 in steps of 0.005.
THRESHOLD_GRID = range(100, 901, 5)

SELECTION_RULE = "greatest validation F1 at the tuned threshold; ties go by validation ROC-AUC, then recall"
SCORECARD_METRICS = tuple(
    f"{split}_{metric}" for split in HELD_OUT for metric in STORED_METRICS
)


def metrics_at(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each group's confusion counts and five rounded metrics at the given threshold."""
    return _select_metrics(
        roc_auc(scores_df, keys, confusion_conditions(threshold)), keys
    )


def metrics_on_curve(
    roc_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the same result as ``metrics_at`` from precomputed ``roc_points``, in one small aggregation."""
    is_flagged = f"threshold >= {sql_double(threshold)}"
    cells = (
        f"sum(if({is_flagged}, positives, 0)) AS tp",
        f"sum(if({is_flagged}, negatives, 0)) AS fp",
        f"sum(if({is_flagged}, 0, positives)) AS fn",
        f"sum(if({is_flagged}, 0, negatives)) AS tn",
    )
    return _select_metrics(
        roc_df.groupBy(*keys).agg(
            *map(F.expr, cells), area_under_points().alias("roc_auc")
        ),
        keys,
    )


def _select_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    metrics = round_metrics({**classification_metrics(), "roc_auc": F.col("roc_auc")})
    return counts_df.withColumns(metrics).select(*keys, *CONFUSION_CELLS, *METRICS)


def confusion_matrix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual`` label, ``predicted`` label and ``accounts``."""
    return df.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, accounts)",
    )


def confusion_counts(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each group."""
    cells = (
        F.expr(f"count_if({condition}) AS {cell}")
        for cell, condition in confusion_conditions(threshold).items()
    )
    return scores_df.groupBy(*keys).agg(*cells)


def sweep_thresholds(
    df: DataFrame,
    splits: Sequence[str] = HELD_OUT,
    grid: range = THRESHOLD_GRID,
    keys: Sequence[str] = (MODEL,),
) -> DataFrame:
    """Compute each split's confusion counts and rounded metrics per model and threshold, as ``<split>_<name>``."""
    conditions, derived_counts, metrics = {}, {}, {}
    for split in splits:
        conditions[f"{split}_tp"] = f"split = '{split}' AND {LABEL} = 1"
        conditions[f"{split}_fp"] = f"split = '{split}' AND {LABEL} = 0"
        derived_counts[f"{split}_fn"] = F.expr(f"{split}_tp_total - {split}_tp")
        derived_counts[f"{split}_tn"] = F.expr(f"{split}_fp_total - {split}_fp")
        derived_counts[f"{split}_rows"] = F.expr(f"{split}_tp_total + {split}_fp_total")
        metrics.update(round_metrics(classification_metrics(f"{split}_")))
    counts_df = counts_from_thresholds(
        df.where(F.col("split").isin(*splits)), keys, PROBABILITY, grid, conditions
    )
    return counts_df.withColumns(derived_counts).withColumns(metrics)


def best_thresholds(sweep_df: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Select each model's sweep row with the best validation F1, then recall, then precision.

    Ties prefer the default threshold, then the lowest threshold.
    """
    metric_order = [
        F.desc(f"validation_{metric}") for metric in ("f1", "recall", "precision")
    ]
    order_by = [
        *metric_order,
        (F.col("threshold") == DEFAULT_THRESHOLD).desc(),
        "threshold",
    ]
    return top_rows(sweep_df, keys, order_by, 1).drop("rank_no")


def tuned_confusion_matrix(scores_df: DataFrame) -> DataFrame:
    """Compute the ``confusion_matrix`` for every model and split at the model's tuned threshold."""
    stack_args = ", ".join(
        f"'{split}', " + ", ".join(f"{split}_{cell}" for cell in CONFUSION_CELLS)
        for split in HELD_OUT
    )
    counts_df = best_thresholds(sweep_thresholds(scores_df)).selectExpr(
        MODEL,
        "threshold",
        f"stack({len(HELD_OUT)}, {stack_args}) AS (split, {', '.join(CONFUSION_CELLS)})",
    )
    return confusion_matrix(counts_df, [*MODEL_AND_SPLIT, "threshold"])


def min_cost_thresholds(
    sweep_df: DataFrame, fn_cost: int = 5, fp_cost: int = 1, capacity_percent: int = 25
) -> DataFrame:
    """Select each model's threshold with the lowest validation cost that flags at most ``capacity_percent`` of rows.

    Ties prefer the highest threshold, which is also the fallback if none is within capacity.
    """
    metrics = {
        "within_capacity": f"100 * (validation_tp + validation_fp) <= {capacity_percent:d} * validation_rows"
    }
    for split in HELD_OUT:
        metrics[f"{split}_flagged"] = f"{split}_tp + {split}_fp"
        metrics[f"{split}_cost"] = (
            f"{fn_cost:d} * {split}_fn + {fp_cost:d} * {split}_fp"
        )
    costs_df = sweep_df.selectExpr(
        MODEL, "threshold", *(f"{expr} AS {name}" for name, expr in metrics.items())
    )
    order_by = [
        F.expr("if(within_capacity, validation_cost, null)").asc_nulls_last(),
        F.desc("threshold"),
    ]
    return top_rows(costs_df, [MODEL], order_by, 1).drop("rank_no")


def scorecard(scores_df: DataFrame, preference: Sequence[str] = ()) -> DataFrame:
    """Compute every model's validation and test metrics at its tuned threshold. ``rank_no`` 1 is the champion.

    Test rows affect neither thresholds nor ranks. Remaining ties are broken by ``preference`` order, then by name.
    """
    auc_df = (
        roc_auc(scores_df, MODEL_AND_SPLIT)
        .groupBy(MODEL)
        .agg(
            *(
                F.expr(
                    f"bround(max(if(split = '{split}', roc_auc, null)), {METRIC_DECIMALS}) AS {split}_roc_auc"
                )
                for split in HELD_OUT
            )
        )
    )
    tuned_df = best_thresholds(sweep_thresholds(scores_df)).join(auc_df, MODEL)
    cols = [*SCORECARD_METRICS, *(f"{split}_rows" for split in HELD_OUT)]
    metrics_df = tuned_df.withColumns(
        {f"{split}_threshold": F.col("threshold") for split in HELD_OUT}
    ).select(MODEL, *cols)

    metric_order = [
        F.desc(f"validation_{metric}") for metric in ("f1", "roc_auc", "recall")
    ]
    tiebreakers = [(F.col(MODEL) == name).desc() for name in preference]
    return rank_summary(
        metrics_df, [*metric_order, *tiebreakers, MODEL], "rank_no"
    ).select(MODEL, "rank_no", *cols)


def error_rates_by_group(
    scores_df: DataFrame, attributes: Sequence[str], threshold: float
) -> DataFrame:
    """Compute flag and error rates for each value of each attribute, to reveal disparities between groups."""
    unpivoted_df = unpivot_categories(scores_df, attributes, [PROBABILITY, LABEL])
    counts_df = confusion_counts(unpivoted_df, [FEATURE_NO, "category"], threshold)
    return counts_df.withColumn("attribute", feature_name(attributes)).selectExpr(
        "attribute",
        "category AS group_value",
        "tp + fp + fn + tn AS accounts",
        "try_divide(tp + fp, tp + fp + fn + tn) AS flagged_rate",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "try_divide(tp, tp + fp) AS precision",
    )
