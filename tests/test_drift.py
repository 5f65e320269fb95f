"""Tests for population stability index (PSI) invariants and agreement with a NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from accountwatch.operators.category_drift import categorical_drift
from accountwatch.operators.drift_report import feature_report, shared_features
from accountwatch.operators.numeric_drift import numeric_drift
from accountwatch.plans.drift import approx_numeric_psi
from accountwatch.plans.shared_sql import clean_accounts
from accountwatch.schema import BATCH
from accountwatch.sources.readers import read_table
from tests.support import assert_within_rank_tolerance, collect_records, run_sql

_rng = np.random.default_rng(11)

# Each case is (baseline sample, current sample, expected inner bin edges for the baseline).
CASES = {
    "spread out": (
        np.arange(101.0),
        _rng.uniform(20, 160, 300),
        list(range(10, 100, 10)),
    ),
    "on the edges": (
        np.arange(11.0),
        np.array([0.0, 1, 1, 1, 9, 10]),
        list(range(1, 10)),
    ),
    "ties merge bins": (
        np.repeat([0.0, 1, 2, 9], [55, 20, 20, 6]),
        _rng.poisson(2, 90),
        [1, 2],
    ),
    "rare second value": (
        np.repeat([0.0, 1], [98, 3]),
        np.repeat([0.0, 1], [5, 5]),
        [0.5],
    ),
    "rare close values": (
        np.array([0.0] * 97 + [4000, 4000.5, 4001, 5000]),
        np.arange(6e3),
        [1e3, 2e3, 3e3, 4e3],
    ),
    "many rare values": (
        np.append(np.zeros(400), np.arange(1.0, 21)),
        np.arange(30.0),
        list(range(2, 20, 2)),
    ),
}


def compute_reference_psi(edges, baseline, current):
    histograms = (
        np.bincount(np.searchsorted(edges, sample), minlength=len(edges) + 1)
        for sample in (baseline, current)
    )
    baseline_shares, current_shares = (
        np.maximum(counts / counts.sum(), 1e-6) for counts in histograms
    )
    return float(
        np.sum(
            (current_shares - baseline_shares)
            * np.log(current_shares / baseline_shares)
        )
    )


def create_samples_df(spark, samples_by_segment):
    rows = [
        {"segment": name, "x": float(value)}
        for name, sample in samples_by_segment.items()
        for value in sample
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_computes_bin_edges_and_psi_per_segment(spark):
    baseline_df, current_df = (
        create_samples_df(spark, {name: case[i] for name, case in CASES.items()})
        for i in (0, 1)
    )
    rows = {
        row["segment"]: row
        for row in collect_records(
            numeric_drift(baseline_df, current_df, ["x"], within=["segment"])
        )
    }
    for name, (baseline, current, edges) in CASES.items():
        assert rows[name]["edges"] == edges, name
        assert rows[name]["psi_score"] == pytest.approx(
            compute_reference_psi(edges, baseline, current)
        ), name


@pytest.mark.parametrize("bins", [3, 25])
def test_supports_custom_bin_count(spark, bins):
    baseline, current, _ = CASES["spread out"]
    (row,) = collect_records(
        numeric_drift(
            *(
                create_samples_df(spark, {"all": sample})
                for sample in (baseline, current)
            ),
            ["x"],
            bins=bins,
        )
    )
    edges = np.quantile(baseline, np.arange(1, bins) / bins).round(9)
    assert row["edges"] == pytest.approx(edges)
    assert row["psi_score"] == pytest.approx(
        compute_reference_psi(edges, baseline, current)
    )


def test_psi_is_zero_for_constant_baseline_or_empty_sample(spark):
    baseline_df = create_samples_df(spark, {"constant": [4, 4], "emptied": [1, 2, 3]})
    current_df = create_samples_df(
        spark, {"constant": [1, 9], "emptied": [math.nan, math.inf], "new": [1, 2]}
    )
    rows = collect_records(
        numeric_drift(baseline_df, current_df, ["x"], within=["segment"]), "segment"
    )
    actual = [
        (row["reference_rows"], row["current_rows"], row["psi_score"]) for row in rows
    ]
    assert actual == [(2, 2, 0.0), (3, 0, 0.0), (0, 2, 0.0)]


def test_new_and_removed_categories_use_epsilon_floor(spark):
    baseline_df = spark.sql(
        "SELECT explode(array('gone', 'gone', null, 'missing')) AS kind"
    )
    current_df = spark.sql("SELECT explode(array('new', null)) AS kind")
    (row,) = collect_records(categorical_drift(baseline_df, current_df, ["kind"]))
    assert (row["categories"], row["new_categories"], row["drift_severity"]) == (
        3,
        1,
        "high",
    )
    assert row["psi_score"] == pytest.approx(2 * (0.5 - 1e-6) * math.log(0.5 / 1e-6))


def test_duplicating_all_rows_causes_no_drift(spark, awkward_tables):
    accounts_df = read_table(spark, awkward_tables, "account_snapshots")
    report = collect_records(
        feature_report(accounts_df, accounts_df.union(accounts_df), by=())
    )
    assert len({row["feature"] for row in report}) == 18
    assert {row["psi_score"] for row in report} == {0.0}


def test_feature_is_numeric_only_if_numeric_in_both_schemas(spark):
    baseline_df = spark.sql(
        "SELECT 'a' AS customer_id, 1 AS code, 2 AS seats, 3 AS only_here, 1 AS risk_label"
    )
    current_df = spark.sql(
        "SELECT 'a' AS customer_id, 2.5D AS seats, 'x' AS code, 0 AS risk_label"
    )
    assert shared_features(baseline_df, current_df) == (("seats",), ("code",))


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_psi_matches_reference_for_approximate_bin_edges(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    snapshot = run_sql(
        f"FROM {clean_accounts('account_snapshots')}", tables_dir
    ).to_pandas()
    batches = run_sql(
        f"FROM {clean_accounts('scoring_batches')}", tables_dir
    ).to_pandas()
    rows = collect_records(approx_numeric_psi(spark, tables_dir))
    assert len(rows) == 5 * batches[BATCH].nunique()
    for row in rows:
        baseline = snapshot[row["feature"]].dropna().to_numpy()
        current = (
            batches.loc[batches[BATCH] == row[BATCH], row["feature"]]
            .dropna()
            .to_numpy()
        )
        for decile in range(1, 10):
            assert_within_rank_tolerance(row["edges"], baseline, decile / 10)
        assert row["edges"] == sorted(set(row["edges"]))
        assert row["current_rows"] == len(current)
        assert row["psi_score"] == pytest.approx(
            compute_reference_psi(row["edges"], baseline, current)
            if len(current)
            else 0
        )
