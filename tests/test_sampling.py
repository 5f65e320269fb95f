"""Tests that trial samples and stressed batches are correctly sized, unbiased and independent of partitioning."""

import numpy as np
import pytest

from accountwatch.jobs.datasets import draw_trial_batch, stress_batches
from accountwatch.jobs.inputs import read_batches
from accountwatch.operators.whatif import (
    STRESSED_INPUTS,
    sample_accounts,
    apply_random_stress,
)
from accountwatch.plans.shared_sql import clean_accounts
from accountwatch.schema import ID, INPUTS, LABEL
from accountwatch.sources.readers import table_path
from tests.support import frame, generate_accounts, collect_records, run_sql


def create_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        f"string(id) AS {ID}", f"int(id < {positives}) AS {LABEL}"
    )


def test_sample_is_unbiased_and_deterministic(spark):
    accounts_df = frame(spark, "account_snapshots", generate_accounts(3000))
    sample = collect_records(sample_accounts(accounts_df), ID)
    sampled_ids = [
        int(row["source_customer_id"].removeprefix("ACC-")) for row in sample
    ]
    assert [row[ID] for row in sample] == [
        f"NEW-{number:06d}" for number in range(1, 751)
    ]
    assert len(set(sampled_ids)) == 750
    assert np.mean(sampled_ids) == pytest.approx(1500, abs=100)
    assert collect_records(sample_accounts(accounts_df.repartition(5)), ID) == sample


def test_small_snapshot_is_fully_sampled_into_valid_scoring_batch(
    spark, awkward_tables, tmp_path
):
    sample = collect_records(
        draw_trial_batch(
            spark, table_path(awkward_tables, "account_snapshots"), str(tmp_path)
        )
    )
    accounts = run_sql(
        f"FROM {clean_accounts('account_snapshots')}", awkward_tables
    ).to_pylist()
    sampled_inputs = {
        row["source_customer_id"]: [row[name] for name in INPUTS] for row in sample
    }
    assert sampled_inputs == {
        row[ID]: [row[name] for name in INPUTS] for row in accounts
    }
    assert read_batches(spark, f"{tmp_path}/trial_batch").count() == len(accounts)


def test_stress_perturbations_are_uniform_independent_and_deterministic(spark):
    initial_values = ("0", "0", "4D", "50D")
    columns = (
        f"{value} AS {name}"
        for value, name in zip(initial_values, STRESSED_INPUTS, strict=True)
    )
    df = spark.range(20_000).selectExpr("id", *columns)
    stressed_rows = collect_records(apply_random_stress(df, "id"), "id")
    assert (
        collect_records(apply_random_stress(df.repartition(3), "id"), "id")
        == stressed_rows
    )

    shifted = np.array(
        [
            [row[name] for name in STRESSED_INPUTS]
            for row in stressed_rows
            if row["shifted"]
        ]
    )
    assert len(shifted) == pytest.approx(5600, abs=2 * 20_000**0.5)
    assert shifted.min(axis=0) == pytest.approx([1, 0, 3.2, 38], abs=0.02)
    assert shifted.max(axis=0) == pytest.approx([4, 2, 3.9, 48], abs=0.02)
    assert shifted.mean(axis=0) == pytest.approx([2.5, 1, 3.55, 43], rel=0.03)
    assert np.abs(np.corrcoef(shifted.T) - np.identity(4)).max() < 0.05


def test_stress_fills_nulls_in_shifted_inputs_and_preserves_other_values(
    spark, awkward_tables, tmp_path
):
    stressed_rows = collect_records(
        stress_batches(
            spark, table_path(awkward_tables, "scoring_batches"), str(tmp_path)
        ),
        "row_id",
    )
    original_rows = run_sql(
        f"FROM {clean_accounts('scoring_batches')} ORDER BY row_id", awkward_tables
    ).to_pylist()
    for row, original in zip(stressed_rows, original_rows, strict=True):
        unchanged_columns = [
            name
            for name in original
            if not (row["shifted"] and name in STRESSED_INPUTS)
        ]
        assert [row[name] for name in unchanged_columns] == [
            original[name] for name in unchanged_columns
        ]
        if row["shifted"]:
            assert (
                1
                <= row["support_ticket_count"] - (original["support_ticket_count"] or 0)
                <= 4
            )
            assert 1 <= row["satisfaction_score"] <= 5
            assert 1 <= row["product_usage_score"] <= 100
