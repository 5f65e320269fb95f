"""Streaming alerts for accounts entering the high risk band, updated or retracted as later predictions arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accountwatch.functions.bands import DEFAULT_BANDS
from accountwatch.functions.literals import sql_double
from accountwatch.operators.predictions import (
    PREDICTION_ORDER,
    filter_valid_predictions,
)
from accountwatch.schema import BATCH, ID, PROBABILITY
from accountwatch.sources.versioned import VersionedTable
from accountwatch.streaming.feeds import start_foreach_batch, make_upsert_handler
from accountwatch.validation import require_probability

_KEYS = (ID, BATCH)


def start_alerts(
    prediction_log: DataFrame,
    output: str,
    high_threshold: float = DEFAULT_BANDS.high,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each week in which an account is high risk but was not in its previous scored week.

    A late or corrected prediction can change the alerts for its own week and the next scored week. Each upsert to the
    ``alerts`` table contains only the alerts that the micro-batch added, updated or retracted (as null tombstones).
    """
    require_probability(high_threshold, "The high threshold")
    spark = prediction_log.sparkSession
    state_table = VersionedTable(spark, f"{output}/standing_predictions", _KEYS)

    def upsert_alerts(merged_df: DataFrame, batch_id: int) -> None:
        new_alert, old_alert = (
            _build_alert(name, high_threshold)
            for name in ("prediction", "prediction_before")
        )
        alerts = merged_df.select(
            *_KEYS, new_alert.alias("alert"), old_alert.alias("before")
        )
        _open_table(spark, output).upsert(
            batch_id, alerts.where("NOT (alert <=> before)").drop("before")
        )

    prediction = F.struct(*PREDICTION_ORDER, PROBABILITY).alias("prediction")
    predictions = filter_valid_predictions(prediction_log).select(*_KEYS, prediction)
    return start_foreach_batch(
        predictions,
        make_upsert_handler(state_table, [ID], upsert_alerts),
        output,
        interval,
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the active alerts, each with the previous prediction if there is one."""
    return (
        _open_table(spark, output)
        .read()
        .where("alert IS NOT NULL")
        .select(*_KEYS, "alert.*")
    )


def _build_alert(prediction_col: str, threshold: float) -> Column:
    """Build the alert struct from ``prediction_col``, or null. Assumes at most one row per account and week."""
    high = sql_double(threshold)
    probability = f"{prediction_col}.{PROBABILITY}"
    window_clause = f"IGNORE NULLS OVER (PARTITION BY {ID} ORDER BY {BATCH})"
    previous_date = f"lag(if({prediction_col} IS NULL, null, {BATCH})) {window_clause}"
    previous_probability = f"lag({probability}) {window_clause}"
    alert = f"struct({probability}, {previous_date} AS previous_date, {previous_probability} AS previous_probability)"
    return F.expr(
        f"if({probability} >= {high} AND nvl({previous_probability} < {high}, true), {alert}, null)"
    )


def _open_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/alerts", _KEYS)
