"""Tests for ranking, running totals, top-k and joins on skewed data where one key holds a third of the rows."""

from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from accountwatch.operators import lookup
from accountwatch.operators.lookup import Lookup, collect_bounded
from accountwatch.operators.ordering import (
    latest_per_key,
    number_rows,
    rank_summary,
    running_totals,
    top_rows,
)
from accountwatch.operators.predictions import (
    filter_top_k_candidates,
    deduplicate_predictions,
    get_top_risk_predictions,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN null ELSE string(id % 50) END AS key"
    return spark.range(3000).selectExpr("id", key_expr, "id % 7 - 2 AS amount")


@pytest.fixture
def many_slices(configured):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_running_totals_accumulate_across_partitions(skewed, many_slices):
    rows = collect_records(
        running_totals(skewed, ["key"], ["id"], {"sum": "amount"}), "key", "id"
    )
    assert len(rows) == 3000
    for _, group_iter in groupby(rows, lambda row: row["key"]):
        group = list(group_iter)
        running_sums = list(accumulate(row["amount"] for row in group))
        assert [(row["sum"], row["sum_total"]) for row in group] == [
            (total, running_sums[-1]) for total in running_sums
        ]


def test_rows_are_numbered_without_gaps(skewed, many_slices):
    rows = collect_records(number_rows(skewed, [F.desc("id")], "place"))
    assert {row["id"] + row["place"] for row in rows} == {3000}


def test_rank_summary_is_independent_of_small_table_threshold(
    skewed, many_slices, monkeypatch
):
    expected = collect_records(rank_summary(skewed, ["amount", "id"], "place"), "id")
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 10)
    assert (
        collect_records(rank_summary(skewed, ["amount", "id"], "place"), "id")
        == expected
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_rows_handles_small_and_large_limits(spark, count):
    df = spark.range(3000).selectExpr("id", "id % 2 AS key")
    actual = collect_records(top_rows(df, ["key"], ["id"], count), "id")
    assert [(row["id"], row["rank_no"]) for row in actual] == [
        (i, i // 2 + 1) for i in range(2 * count)
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions_df = spark.sql(
        "FROM VALUES (1, 5, 1, 'old'), (1, 5, 2, null), (1, 4, 9, 'older') AS t(key, day, id, text)"
    )
    assert collect_records(latest_per_key(versions_df, ["key"], ["day", "id"])) == [
        {"key": 1, "day": 5, "id": 2, "text": None}
    ]


def test_top_k_prefilter_keeps_highest_risks_despite_heavy_duplication(spark):
    log_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 29999, id) AS prediction_id",
        "DATE '2025-01-06' AS batch_date",
        "prediction_id / 30000D AS risk_probability",
    )
    candidates_df = deduplicate_predictions(
        filter_top_k_candidates(log_df, "prediction_id")
    )
    assert candidates_df.count() < 500
    expected = sorted((i for i in range(30_000) if i % 3), reverse=True)[:25]
    assert [
        row["prediction_id"]
        for row in collect_records(
            get_top_risk_predictions(candidates_df, "prediction_id"), "rank_no"
        )
    ] == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_salts_hot_key_and_matches_plain_join(
    skewed, many_slices, monkeypatch, how
):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 5)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    counts_df = skewed.where("key <> '2'").groupBy("key").count()
    counts_lookup = Lookup.of(counts_df)
    joined_df = counts_lookup.join_to(skewed, ["key"], how)
    assert not counts_lookup.small
    assert collect_records(joined_df, "id") == collect_records(
        skewed.join(counts_df, "key", how), "id"
    )
    rows_with_partition_id = collect_records(
        joined_df.withColumn("task", F.spark_partition_id())
    )
    assert (
        len({row["task"] for row in rows_with_partition_id if row["key"] == "hot"}) > 1
    )


def test_lookup_over_byte_limit_is_not_small(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_SMALL_BYTES", 1000)
    assert not Lookup.of(spark.sql("SELECT repeat('x', 2000) AS text")).small


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 9 things"):
        collect_bounded(spark.range(10), 9, "things")
