"""Tests that each stream's final state matches its batch query, regardless of micro-batch boundaries and restarts."""

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accountwatch.models.registry import Registry
from accountwatch.models.scoring import score_accounts
from accountwatch.operators.category_drift import categorical_drift
from accountwatch.operators.numeric_drift import numeric_drift
from accountwatch.operators.predictions import (
    get_latest_predictions,
    with_previous_prediction,
)
from accountwatch.plans.evaluation import model_quality_by_week
from accountwatch.plans.intake import ticket_measures
from accountwatch.plans.portfolio import risk_bands
from accountwatch.plans.scoring import weekly_scoring_job
from accountwatch.schema import (
    BAND,
    BATCH,
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    PROBABILITY,
)
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.versioned import VersionedTable
from accountwatch.streaming.alerts import read_alerts, start_alerts
from accountwatch.streaming.band_counts import read_band_counts, start_band_counts
from accountwatch.streaming.confusion import read_confusion, start_confusion
from accountwatch.streaming.drift import read_drift, start_drift
from accountwatch.streaming.feeds import read_file_stream
from accountwatch.streaming.scoring import read_scores, start_scoring
from accountwatch.streaming.tickets import read_ticket_measures, start_ticket_measures
from accountwatch.validation import InvalidDataError
from tests.support import assert_same_rows, run_sql, write_parquet

NUM_INCREMENTS = 3


class StatefulStreamSpec(NamedTuple):
    """A stateful stream's start and read functions, equivalent batch query and source tables."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    in_batch: Callable[[SparkSession, str], DataFrame]
    tables: tuple[str, ...] = ("prediction_log",)


def all_band_counts(spark, folder):
    grouped_bands = (
        risk_bands(spark, folder, 0.35, 0.65).dropna(subset=BAND).groupBy(BATCH, BAND)
    )
    return grouped_bands.agg(
        F.expr("count(*) AS predictions"), F.avg(PROBABILITY).alias("mean_probability")
    )


def all_drift(spark, folder):
    input_dfs = [
        read_table(spark, folder, name)
        for name in ("account_snapshots", "scoring_batches")
    ]
    columns = [BATCH, "feature", "current_rows", "psi_score", "drift_severity"]
    numeric_drift_df = numeric_drift(*input_dfs, NUMERIC_INPUTS, [BATCH]).select(
        columns
    )
    return numeric_drift_df.union(
        categorical_drift(*input_dfs, CATEGORICAL_INPUTS, [BATCH]).select(columns)
    )


def all_alerts(spark, folder):
    predictions_df = with_previous_prediction(
        get_latest_predictions(read_table(spark, folder, "prediction_log"))
    )
    entered_high_risk = (
        f"{PROBABILITY} >= 0.65D AND nvl(previous_probability, 0) < 0.65D"
    )
    return predictions_df.where(entered_high_risk).drop("prediction_id", "scored_at")


def all_confusion(spark, folder):
    weekly_quality_df = model_quality_by_week(spark, folder)
    return weekly_quality_df.selectExpr(
        BATCH, "tp", "fp", "fn", "tn", "predicted - tp - fp - fn - tn AS pending"
    )


STATEFUL_STREAMS = {
    "bands": StatefulStreamSpec(start_band_counts, read_band_counts, all_band_counts),
    "drift": StatefulStreamSpec(
        start_drift, read_drift, all_drift, ("scoring_batches",)
    ),
    "alerts": StatefulStreamSpec(start_alerts, read_alerts, all_alerts),
    "confusion": StatefulStreamSpec(
        start_confusion,
        read_confusion,
        all_confusion,
        ("prediction_log", "account_outcomes"),
    ),
    "tickets": StatefulStreamSpec(
        start_ticket_measures,
        read_ticket_measures,
        ticket_measures,
        ("support_tickets",),
    ),
}


@pytest.fixture
def land(spark, awkward_tables, tmp_path, configured):
    """Return a helper that writes selected thirds of an unordered table and streams them. Extra parts are empty."""
    configured("spark.sql.shuffle.partitions", "2")

    def write_parts_and_read_stream(table, parts=range(NUM_INCREMENTS)):
        rows = run_sql(f"FROM {table}", awkward_tables).to_pylist()
        for part in parts:
            write_parquet(
                tmp_path / table,
                table,
                rows[part::NUM_INCREMENTS] if part < NUM_INCREMENTS else [],
                f"part-{part}",
            )
        return read_file_stream(
            spark, str(tmp_path / table), table, files_per_increment=1
        )

    return write_parts_and_read_stream


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_state_matches_batch_after_restarts_and_empty_input(
    spark, awkward_tables, tmp_path, monkeypatch, land, name
):
    stream = STATEFUL_STREAMS[name]
    output = f"{tmp_path}/out"
    original_write = VersionedTable._write
    baseline_args = (
        [table_path(awkward_tables, "account_snapshots")] if name == "drift" else []
    )

    def run_stream(*parts):
        stream.start(
            *(land(table, parts) for table in stream.tables), *baseline_args, output
        ).awaitTermination()

    def fail_after_write(table, version, *args):
        original_write(table, version, *args)
        if version == 2:
            raise InterruptedError

    run_stream(NUM_INCREMENTS)
    assert stream.read(spark, output).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(VersionedTable, "_write", fail_after_write)
        run_stream(0, 1, 2)
    assert not stream.read(spark, output).isEmpty()
    run_stream(NUM_INCREMENTS + 1)
    assert_same_rows(
        stream.read(spark, output).toArrow(),
        stream.in_batch(spark, awkward_tables).toArrow(),
    )


def test_scores_are_appended_exactly_once_across_restarts(
    spark, awkward_tables, tmp_path, land
):
    output = f"{tmp_path}/out"
    for parts in ([2], [], [0, 1]):
        start_scoring(
            land("scoring_batches", parts), awkward_tables, output
        ).awaitTermination()
    actual_df = read_scores(spark, output)
    assert_same_rows(
        actual_df.toArrow(),
        weekly_scoring_job(spark, awkward_tables).select(actual_df.columns).toArrow(),
    )


def test_streaming_scores_match_batch_for_promoted_forest(
    spark, awkward_tables, tmp_path, land
):
    (forest,) = Registry(spark, awkward_tables).models(["forest"])
    registry = Registry(spark, f"{tmp_path}/registry")
    registry.promote(forest, "forest")
    start_scoring(
        land("scoring_batches"), registry.folder, f"{tmp_path}/out"
    ).awaitTermination()
    actual_df = read_scores(spark, f"{tmp_path}/out")
    expected_df = score_accounts(
        read_table(spark, awkward_tables, "scoring_batches"), forest
    )
    assert_same_rows(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )


def test_file_stream_validates_path_and_schema_of_existing_files(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(
        FileNotFoundError, match="feed of prediction_log does not exist"
    ):
        read_file_stream(spark, f"{tmp_path}/log", "prediction_log")
    assert read_file_stream(spark, str(tmp_path), "prediction_log").isStreaming
    missing_columns_df = read_table(spark, awkward_tables, "prediction_log").drop(
        "scored_at", PROBABILITY
    )
    missing_columns_df.write.parquet(f"{tmp_path}/log", partitionBy=BATCH)
    with pytest.raises(InvalidDataError, match="columns: scored_at, risk_probability$"):
        read_file_stream(spark, f"{tmp_path}/log", "prediction_log")


def test_streams_validate_inputs_before_starting(awkward_tables, tmp_path, land):
    stream_df = land("scoring_batches")
    output = tmp_path / "out"
    with pytest.raises(ValueError, match="medium is 0.8"):
        start_scoring(stream_df, awkward_tables, str(output), medium_threshold=0.8)
    with pytest.raises(InvalidDataError, match="columns: region"):
        start_scoring(stream_df.drop("region"), awkward_tables, str(output))
    with pytest.raises(InvalidDataError, match="Drift baseline is empty"):
        start_drift(
            stream_df, write_parquet(tmp_path, "account_snapshots", []), str(output)
        )
    assert not output.exists()
