"""Reference DuckDB SQL for the evaluation queries."""

from accountwatch.plans.shared_sql import (
    PRODUCTION_MODEL,
    LATEST_PREDICTIONS,
    linear_scores,
    outcomes_as_of,
    texts,
)


def _rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers, rounded half-even to six decimals in exact arithmetic.

    The result is null if the denominator is zero or null.
    """
    scaled = f"(({numerator})::HUGEINT * 1000000)"
    divisor = f"nullif({denominator}, 0)"
    round_up = f"2 * ({scaled} % {divisor}) + ({scaled} // {divisor}) % 2 > {divisor}"
    return f"({scaled} // {divisor} + ({round_up})::INT) / 1e6"


def _confusion_counts(threshold: str) -> str:
    return f"""count(*) FILTER (risk_probability >= {threshold} AND risk_label = 1) AS tp,
               count(*) FILTER (risk_probability >= {threshold} AND risk_label = 0) AS fp,
               count(*) FILTER (risk_probability < {threshold} AND risk_label = 1) AS fn,
               count(*) FILTER (risk_probability < {threshold} AND risk_label = 0) AS tn"""


_METRICS = f"""coalesce({_rounded_ratio("tp + tn", "tp + fp + fn + tn")}, 0) AS accuracy,
               coalesce({_rounded_ratio("tp", "tp + fp")}, 0) AS precision,
               coalesce({_rounded_ratio("tp", "tp + fn")}, 0) AS recall,
               coalesce({_rounded_ratio("2 * tp", "2 * tp + fp + fn")}, 0) AS f1"""


def _auc_pair_counts(scores: str, group_keys: str) -> str:
    """Build a query for ROC-AUC and its concordant and tied pair counts by ranking all rows in each group."""
    return f"""(
        SELECT {group_keys}, count(*) FILTER (risk_label = 1) AS positives, count(*) FILTER (risk_label = 0) AS negatives,
            sum(risk_label * (up_to - alike))::BIGINT AS won_pairs, sum(risk_label * alike)::BIGINT AS tied_pairs,
            (won_pairs + tied_pairs / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT *, sum(1 - risk_label) OVER (PARTITION BY {group_keys} ORDER BY risk_probability) AS up_to,
                  sum(1 - risk_label) OVER (PARTITION BY {group_keys}, risk_probability) AS alike
              FROM {scores})
        GROUP BY {group_keys})"""


def _metrics_at(scores: str, group_keys: str, threshold: str) -> str:
    return f"""(
        SELECT counts.*, {_METRICS},
            {_rounded_ratio("2 * won_pairs + tied_pairs", "2 * positives * negatives")} AS roc_auc
        FROM (SELECT {group_keys}, {_confusion_counts(threshold)} FROM {scores} GROUP BY {group_keys}) counts
        JOIN {_auc_pair_counts(scores, group_keys)} USING ({group_keys}))"""


BINARY_METRICS = _metrics_at("holdout_scores", "model_name, split", "0.5")

ROC_AUC = _auc_pair_counts("holdout_scores", "model_name, split")

ROC_CURVE = """
    WITH steps AS (
        SELECT model_name, split, risk_probability AS threshold, sum(risk_label) AS ones, sum(1 - risk_label) AS zeros
        FROM holdout_scores GROUP BY ALL
        UNION ALL SELECT DISTINCT model_name, split, NULL, 0, 0 FROM holdout_scores)
    SELECT model_name, split, row_number() OVER down - 1 AS point_no, threshold,
        (sum(ones) OVER down)::BIGINT AS tp, (sum(zeros) OVER down)::BIGINT AS fp,
        tp / nullif(sum(ones) OVER whole, 0) AS tpr, fp / nullif(sum(zeros) OVER whole, 0) AS fpr
    FROM steps
    WINDOW whole AS (PARTITION BY model_name, split),
        down AS (PARTITION BY model_name, split ORDER BY threshold DESC NULLS FIRST)"""

_SWEEP = f"""(
    SELECT *, {_METRICS} FROM (
        SELECT model_name, split, step, threshold, {_confusion_counts("threshold")}
        FROM (SELECT *, (100 + 5 * step) / 1000 AS threshold
              FROM (SELECT *, unnest(range(161))::INT AS step FROM holdout_scores))
        GROUP BY ALL))"""

THRESHOLD_SWEEP = f"SELECT * EXCLUDE (split) FROM {_SWEEP} WHERE split = 'validation'"

BEST_THRESHOLD = f"""
    SELECT model_name, threshold, precision, recall, f1 FROM ({THRESHOLD_SWEEP})
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY f1 DESC, recall DESC, precision DESC, threshold <> 0.5, threshold) = 1"""

_SCORES_WITH_BEST_THRESHOLD = f"(SELECT holdout_scores.*, threshold FROM holdout_scores JOIN ({BEST_THRESHOLD}) USING (model_name))"

CONFUSION_MATRIX = f"""
    SELECT model_name, split, threshold, actual, predicted,
        count(*) FILTER (risk_label = actual AND (risk_probability >= threshold)::INT = predicted) AS accounts
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_SCORES_WITH_BEST_THRESHOLD}) GROUP BY ALL"""

COST_THRESHOLD = f"""
    WITH costs AS (
        SELECT model_name, split, threshold, tp + fp AS flagged, 5 * fn + fp AS cost,
            4 * flagged <= tp + fp + fn + tn AS allowed
        FROM {_SWEEP})
    SELECT model_name, threshold, v.allowed AS within_capacity, v.flagged AS validation_flagged,
        v.cost AS validation_cost, t.flagged AS test_flagged, t.cost AS test_cost
    FROM costs v JOIN costs t USING (model_name, threshold)
    WHERE v.split = 'validation' AND t.split = 'test' AND (v.allowed OR threshold = 0.9)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY v.cost, threshold DESC) = 1"""

_SPLIT_METRIC_COLUMNS = ", ".join(
    f"{split}.{metric} AS {split}_{metric}"
    for split in ("validation", "test")
    for metric in ("accuracy", "precision", "recall", "f1", "roc_auc", "threshold")
)

MODEL_SCORECARD = f"""
    WITH tuned AS MATERIALIZED {_SCORES_WITH_BEST_THRESHOLD},
    measured AS (
        SELECT *, tp + fp + fn + tn AS n FROM {_metrics_at("tuned", "model_name, split, threshold", "threshold")})
    SELECT model_name, row_number() OVER (
            ORDER BY validation.f1 DESC, validation.roc_auc DESC, validation.recall DESC, model_name)::INT AS rank_no,
        {_SPLIT_METRIC_COLUMNS}, validation.n AS validation_rows, test.n AS test_rows
    FROM measured validation JOIN measured test USING (model_name)
    WHERE validation.split = 'validation' AND test.split = 'test'"""

CALIBRATION_TABLE = """
    SELECT model_name, split, len(list_filter(range(1, 10), lambda k: risk_probability >= k / 10))::INT AS bin,
        count(*) AS row_count, avg(risk_probability) AS mean_probability, avg(risk_label) AS positive_rate,
        avg((risk_probability - risk_label) ** 2) AS brier_score
    FROM holdout_scores GROUP BY ALL"""

MODEL_QUALITY_BY_WEEK = f"""
    WITH judged AS (SELECT * FROM {LATEST_PREDICTIONS} LEFT JOIN {outcomes_as_of()} USING (customer_id, batch_date))
    SELECT counts.*, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, roc_auc
    FROM (SELECT batch_date, count(*) AS predicted, {_confusion_counts("0.5")} FROM judged GROUP BY batch_date) counts
    JOIN {_auc_pair_counts("judged", "batch_date")} USING (batch_date)"""

_SCORED_SNAPSHOT = f"""(
    SELECT account_snapshots.*, model_version, p AS risk_probability, coalesce(test_metrics.threshold, 0.5) AS threshold
    FROM account_snapshots JOIN {linear_scores("account_snapshots", "customer_id")} USING (customer_id)
    JOIN model_registry USING (model_version))"""

_SCORES_BY_GROUP = texts(
    _SCORED_SNAPSHOT,
    ("region", "customer_segment", "contract_type"),
    "risk_probability, threshold, risk_label",
)

FAIRNESS_BY_GROUP = f"""
    SELECT feature AS attribute, coalesce(category, 'missing') AS group_value, count(*) AS accounts,
        avg(flagged) AS flagged_rate, avg(flagged) FILTER (risk_label = 1) AS recall,
        avg(flagged) FILTER (risk_label = 0) AS false_positive_rate, avg(risk_label) FILTER (flagged = 1) AS precision
    FROM (SELECT *, (risk_probability >= threshold)::INT AS flagged FROM {_SCORES_BY_GROUP}) GROUP BY 1, 2"""

HOLDOUT_METRICS = f"""
    WITH scored AS MATERIALIZED {_SCORED_SNAPSHOT}
    SELECT * FROM {_metrics_at("scored", "model_version, threshold", "threshold")}"""

PROMOTED_REGISTRY = f"""
    SELECT model_version, model_name, 'archive' AS stage,
        model_version = (SELECT model_version FROM {PRODUCTION_MODEL}) AS replaced, validation_metrics.threshold,
        validation_metrics.f1 AS validation_f1, test_metrics.f1 AS test_f1
    FROM model_registry
    UNION ALL
    SELECT (SELECT max(model_version) + 1 FROM model_registry), model_name, 'production', false, validation_threshold,
        validation_f1, test_f1
    FROM ({MODEL_SCORECARD}) WHERE rank_no = 1"""
