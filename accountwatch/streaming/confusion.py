"""Streaming confusion matrix counts from predictions and delayed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accountwatch.functions.metrics import confusion_conditions
from accountwatch.operators.outcomes import OUTCOME_ORDER
from accountwatch.operators.predictions import (
    PREDICTION_ORDER,
    filter_valid_predictions,
)
from accountwatch.schema import BATCH, ID, LABEL, PROBABILITY
from accountwatch.sources.versioned import VersionedTable
from accountwatch.streaming.feeds import start_foreach_batch, make_upsert_handler

_KEYS = (BATCH, ID)
_SORT_KEY_EXPR = f"shiftleft(bigint(unix_date({BATCH})), 32) + shiftrightunsigned(xxhash64({ID}), 32)"
_CELL_CONDITIONS = {**confusion_conditions(), "pending": f"{LABEL} IS NULL"}


def start_confusion(
    prediction_log: DataFrame,
    account_outcomes: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each week's confusion matrix and the number of scored accounts whose outcome is still pending.

    A prediction and its outcome may arrive in either order. Revising one moves the account to the appropriate cell.
    """
    spark = prediction_log.sparkSession
    state_table = VersionedTable(spark, f"{output}/matches", _KEYS, _SORT_KEY_EXPR)
    counts_table = _open_table(spark, output)

    def update_counts(merged_df: DataFrame, batch_id: int) -> None:
        deltas = _compute_confusion_deltas(merged_df)
        by_week = (
            counts_table.read_before(batch_id, deltas)
            .unionByName(deltas)
            .groupBy(BATCH)
        )
        counts_table.replace(
            batch_id,
            by_week.agg(
                *(F.expr(f"sum({cell}) AS {cell}") for cell in _CELL_CONDITIONS)
            ),
        )

    prediction = F.struct(*PREDICTION_ORDER, PROBABILITY).alias("prediction")
    outcome = F.struct(*OUTCOME_ORDER, LABEL).alias("outcome")
    predictions = filter_valid_predictions(prediction_log).select(*_KEYS, prediction)
    outcomes = account_outcomes.where(f"{ID} IS NOT NULL").select(*_KEYS, outcome)
    combined_df = predictions.unionByName(outcomes, allowMissingColumns=True)
    return start_foreach_batch(
        combined_df,
        make_upsert_handler(state_table, _KEYS, update_counts),
        output,
        interval,
    )


def read_confusion(spark: SparkSession, output: str) -> DataFrame:
    """Read the confusion matrix counts as of the latest micro-batch."""
    return _open_table(spark, output).read()


def _compute_confusion_deltas(merged_df: DataFrame) -> DataFrame:
    """Emit +1 for the current cell and -1 for the previous cell of each affected account and week."""
    signed_df = merged_df.selectExpr(
        BATCH,
        f"""stack(2, 1L, prediction.{PROBABILITY}, outcome.{LABEL},
                    -1L, prediction_before.{PROBABILITY}, outcome_before.{LABEL}) AS (sign, {PROBABILITY}, {LABEL})""",
    )
    cell_exprs = (
        f"if({condition}, sign, 0) AS {cell}"
        for cell, condition in _CELL_CONDITIONS.items()
    )
    return signed_df.where(f"{PROBABILITY} IS NOT NULL").selectExpr(BATCH, *cell_exprs)


def _open_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/confusion", [BATCH])
