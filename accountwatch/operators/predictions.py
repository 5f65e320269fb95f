"""Prediction reports: risk bands, action workloads, review queues and spend at risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountwatch.functions.bands import (
    BAND_NAMES,
    DEFAULT_BANDS,
    Bands,
    recommended_action,
)
from accountwatch.functions.numeric import finite, share
from accountwatch.functions.stability import category_label
from accountwatch.operators.histograms import (
    counts_from_thresholds,
    equal_width_histogram,
)
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import latest_per_key, number_rows, top_rows
from accountwatch.schema import ACTION, BAND, BATCH, ID, PROBABILITY
from accountwatch.sources.workspace import checkpoint

HISTOGRAM_BINS = 25
TOP_RISK_LIMIT = 25

# Sort columns for picking the latest prediction per account and week; the row with the greatest values is kept.
PREDICTION_ORDER = ("scored_at", "prediction_id")

# Candidate band thresholds, in thousandths: 5% to 95% in steps of 5%.
_BAND_GRID = range(50, 951, 50)
_QUEUE_GRID = range(0, 1001, 5)


def deduplicate_predictions(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Select the prediction id, batch, probability and any extra ``columns``, and drop duplicate rows."""
    return prediction_log.select(
        "prediction_id", BATCH, *columns, PROBABILITY
    ).distinct()


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep predictions with a non-null account id and probability."""
    return prediction_log.where(f"{ID} IS NOT NULL AND {PROBABILITY} IS NOT NULL")


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest valid prediction for each account and week."""
    return latest_per_key(
        filter_valid_predictions(prediction_log), [ID, BATCH], PREDICTION_ORDER
    )


def with_bands(predictions: DataFrame, bands: Bands = DEFAULT_BANDS) -> DataFrame:
    """Add the risk band and recommended action; both are null when the probability is null."""
    return predictions.withColumn(BAND, bands.of(PROBABILITY)).withColumn(
        ACTION, recommended_action(BAND)
    )


def with_previous_prediction(latest_predictions: DataFrame) -> DataFrame:
    """Add the date and probability of each account's previous prediction. Expects one row per account and week."""
    account_window = Window.partitionBy(ID).orderBy(BATCH)
    return latest_predictions.withColumns(
        {
            "previous_date": F.lag(BATCH).over(account_window),
            "previous_probability": F.lag(PROBABILITY).over(account_window),
        }
    )


def compute_scoring_kpis(predictions: DataFrame, by: str = BATCH) -> DataFrame:
    """Compute the scored row count, high-band count and mean probability per group (by default, per batch)."""
    return predictions.groupBy(by).agg(
        F.expr(f"count({PROBABILITY}) AS accounts_scored"),
        F.expr(f"count_if({BAND} = 'high') AS high_risk"),
        F.expr(f"avg({PROBABILITY}) AS mean_probability"),
    )


def band_counts(predictions: DataFrame, by: str = BATCH) -> DataFrame:
    """Return the prediction count and share of all three bands per batch, including empty bands."""
    map_entries = ", ".join(
        f"'{name}', count_if({BAND} = '{name}')" for name in BAND_NAMES
    )
    batch_counts = predictions.groupBy(by).agg(
        F.expr(f"map({map_entries}) AS counts"), F.expr(f"count({BAND}) AS total")
    )
    band_counts = batch_counts.selectExpr(
        by, "total", f"explode(counts) AS ({BAND}, predictions)"
    )
    return band_counts.select(
        by, BAND, "predictions", share("predictions", "total").alias("share")
    )


def compute_action_workload(predictions: DataFrame, by: str = BATCH) -> DataFrame:
    """Count predictions and distinct accounts per batch and recommended action, ranked by descending prediction count."""
    count_exprs = F.expr("count(*) AS predictions"), F.expr(
        f"count(DISTINCT {ID}) AS accounts"
    )
    workload = (
        predictions.where(f"{PROBABILITY} IS NOT NULL")
        .groupBy(by, BAND)
        .agg(*count_exprs)
    )
    ranked = top_rows(workload, [by], [F.desc("predictions"), BAND], len(BAND_NAMES))
    return ranked.select(
        by,
        BAND,
        recommended_action(BAND).alias(ACTION),
        "predictions",
        "accounts",
        "rank_no",
    )


def filter_top_k_candidates(
    predictions: DataFrame, key: str, k: int = TOP_RISK_LIMIT
) -> DataFrame:
    """Prefilter predictions to the candidates for each batch's top ``k``, without sorting or shuffling the input rows.

    Predictions are hashed into ``k`` buckets by ``key``. The bucket maxima come from ``k`` distinct predictions,
    so the smallest of them is a lower bound on the top ``k`` probabilities.
    """
    bucket_maxima = predictions.groupBy(
        BATCH, F.expr(f"pmod(xxhash64({key}), {k:d})")
    ).agg(F.max(PROBABILITY).alias("best"))
    thresholds = bucket_maxima.groupBy(BATCH).agg(
        F.expr(f"if(count(best) = {k:d}, min(best), double('-inf')) AS _bar")
    )
    return (
        Lookup.of(thresholds)
        .join_to(predictions, [BATCH])
        .where(f"{PROBABILITY} >= _bar")
        .select(predictions.columns)
    )


def get_top_risk_predictions(
    predictions: DataFrame, tie_breaker: str, k: int = TOP_RISK_LIMIT, by: str = BATCH
) -> DataFrame:
    """Return the top ``k`` predictions per batch by probability, with their ``rank_no``."""
    ranked = top_rows(
        predictions, [by], [F.desc_nulls_last(PROBABILITY), tie_breaker], k
    )
    return ranked.where(f"{PROBABILITY} IS NOT NULL")


def compute_probability_histogram(
    predictions: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Compute an equal-width histogram over each batch's probability range."""
    counts = equal_width_histogram(
        predictions, [BATCH], PROBABILITY, HISTOGRAM_BINS, ranges
    )
    return counts.withColumnRenamed("count", "predictions")


def count_bands_by_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute each batch's band counts for every medium/high threshold pair, aggregating the predictions only once."""
    threshold_counts = counts_from_thresholds(
        predictions,
        [BATCH],
        PROBABILITY,
        _BAND_GRID,
        {"n": f"{PROBABILITY} IS NOT NULL"},
    )
    batch_counts = threshold_counts.groupBy(BATCH, "n_total").agg(
        F.expr("sort_array(collect_list(struct(step, n))).n AS reaching")
    )
    last_index = len(_BAND_GRID) - 1
    threshold_pairs = batch_counts.withColumn(
        "medium", F.expr(f"explode(sequence(0, {last_index - 1}))")
    )
    threshold_pairs = threshold_pairs.withColumn(
        "high", F.expr(f"explode(sequence(medium + 1, {last_index}))")
    )
    return threshold_pairs.selectExpr(
        BATCH,
        *(
            f"{_BAND_GRID.start // 10} + {_BAND_GRID.step // 10} * {band} AS {band}_percent"
            for band in BAND_NAMES[1:]
        ),
        "n_total - reaching[medium] AS low_count",
        "reaching[medium] - reaching[high] AS medium_count",
        "reaching[high] AS high_count",
    )


def count_band_transitions(
    latest_predictions: DataFrame, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Count accounts per week-over-week band transition; ``from_band`` is 'none' without a prediction exactly a week earlier."""
    is_consecutive_week = F.expr(f"datediff({BATCH}, previous_date) = 7")
    previous_band = F.when(
        is_consecutive_week, bands.of("previous_probability")
    ).otherwise("none")
    transitions = with_previous_prediction(latest_predictions).groupBy(
        BATCH, previous_band.alias("from_band"), bands.of(PROBABILITY).alias("to_band")
    )
    return transitions.agg(F.expr("count(*) AS accounts"))


def build_review_queue(
    latest_predictions: DataFrame, capacity_percent: int = 10
) -> DataFrame:
    """Rank the highest-risk ``capacity_percent`` of each batch's accounts, rounding the queue size up.

    A histogram first finds a probability threshold that fills the queue, so only accounts at or above it are sorted.
    """
    accounts = checkpoint(latest_predictions.select(BATCH, ID, PROBABILITY))
    threshold_counts = counts_from_thresholds(
        accounts, [BATCH], PROBABILITY, _QUEUE_GRID, {"n": "true"}
    )
    with_capacity = threshold_counts.withColumn(
        "places",
        F.expr(f"least(({capacity_percent:d} * n_total + 99) DIV 100, n_total)"),
    )
    thresholds = (
        with_capacity.where("n >= places")
        .groupBy(BATCH, "places")
        .agg(F.max("threshold").alias("bar"))
    )
    candidates = (
        Lookup.of(thresholds).join_to(accounts, [BATCH]).where(f"{PROBABILITY} >= bar")
    )
    ranked = number_rows(candidates, [F.desc(PROBABILITY), ID], "queue_no", [BATCH])
    return ranked.where("queue_no <= places").select(BATCH, "queue_no", ID, PROBABILITY)


def compute_spend_at_risk(
    latest_predictions: DataFrame, contracts: DataFrame, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Compute monthly spend and expected loss per batch and segment, using an as-of join to the contract history."""
    changes = contracts.select(
        ID,
        F.expr(f"date_add(date(changed_at), 1) AS {BATCH}"),
        "changed_at",
        F.struct("customer_segment", finite("monthly_spend").alias("spend")).alias(
            "contract"
        ),
    )
    # Only the last change of each day takes effect. Deduplicating limits even hot accounts to one row per day.
    daily_changes = latest_per_key(changes, [ID, BATCH], ["changed_at"]).drop(
        "changed_at"
    )
    timeline = latest_predictions.select(ID, BATCH, PROBABILITY).unionByName(
        daily_changes, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(ID).orderBy(BATCH, F.asc_nulls_first(PROBABILITY))
    forward_filled = timeline.withColumn(
        "contract", F.last("contract", ignorenulls=True).over(as_of_window)
    )

    segment = category_label("contract.customer_segment").alias("customer_segment")
    grouped = forward_filled.where(f"{PROBABILITY} IS NOT NULL").groupBy(BATCH, segment)
    return grouped.agg(
        F.expr("count(*) AS accounts"),
        F.count_if(F.col(PROBABILITY) >= bands.high).alias("high_risk"),
        F.expr("sum(nvl(contract.spend, 0D)) AS total_spend"),
        F.expr(f"sum(nvl(contract.spend, 0D) * {PROBABILITY}) AS expected_loss"),
    )
