"""Tests for exact and approximate quantiles against NumPy, and for approximate distinct counts."""

import numpy as np
import pyarrow as pa
import pytest

from accountwatch.functions.features import NUMERIC_FEATURES
from accountwatch.functions.numeric import round_to_significant_bits
from accountwatch.operators import quantiles
from accountwatch.operators.profile import profile_distinct_values
from accountwatch.plans.features import approx_feature_quantiles
from accountwatch.plans.intake import approx_distinct_values
from accountwatch.plans.shared_sql import clean_accounts, with_derived_features
from accountwatch.schema import BATCH
from tests.support import assert_within_rank_tolerance, collect_records, run_sql

PERCENTILES = [0, 1, 10, 33, 50, 85, 99, 100]

_rng = np.random.default_rng(5)
SAMPLES = {
    "single": np.array([7.5]),
    "pair": np.array([1.0, 2.0]),
    "constant": np.full(300, -3.0),
    "signed zeros": np.array([-0.0, 0.0, 0.0, -0.0, 1.0, -1.0]),
    "counts": _rng.poisson(0.4, 2000).astype(float),
    "smooth": _rng.normal(0, 50, 3001),
    "all magnitudes": _rng.choice([-1, 1], 1500)
    * 10.0 ** _rng.uniform(-300, 300, 1500),
    "neighbouring doubles": 1 + np.finfo(float).eps * _rng.integers(0, 900, 2500),
    "one hot value": np.where(
        _rng.random(3000) < 0.34, 100.01, _rng.uniform(100, 100.02, 3000)
    ),
}


@pytest.fixture(scope="module")
def values(spark):
    names = [name for name, sample in SAMPLES.items() for _ in sample]
    table = pa.table(
        {
            "sample": [*names, "empty"],
            "value": [*np.concatenate(list(SAMPLES.values())), None],
        }
    )
    return spark.createDataFrame(table).repartition(4)


@pytest.mark.parametrize(
    "fan_out", [quantiles.FAN_OUT, 16], ids=["two passes", "many passes"]
)
def test_exact_quantiles_match_numpy(values, monkeypatch, fan_out):
    monkeypatch.setattr(quantiles, "FAN_OUT", fan_out)
    actual = {
        row["sample"]: row
        for row in collect_records(
            quantiles.compute_exact_quantiles(values, ["sample"], PERCENTILES)
        )
    }
    assert actual.keys() == SAMPLES.keys()
    for name, sample in SAMPLES.items():
        row = actual[name]
        assert (row["observed"], row["least"], row["greatest"]) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        np.testing.assert_allclose(
            row["quantiles"],
            np.percentile(sample, PERCENTILES),
            rtol=1e-12,
            err_msg=name,
        )


def test_cutoff_is_none_without_finite_values(spark):
    assert (
        quantiles.cutoff(
            spark.sql("SELECT explode(array(double('nan'), null)) AS x"), "x", 85
        )
        is None
    )


def test_rounding_to_significant_bits_preserves_order(values):
    rows = collect_records(
        values.dropna().withColumn(
            "cell", round_to_significant_bits("value", quantiles.CELL_BITS)
        ),
        "value",
    )
    rounded_values = [row["cell"] for row in rows]
    assert rounded_values == sorted(rounded_values)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_deciles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    accounts = run_sql(f"FROM {with_derived_features('account_snapshots')}", folder)
    rows = collect_records(approx_feature_quantiles(spark, folder))
    assert len(rows) == 9 * len(NUMERIC_FEATURES)
    for row in rows:
        sample = accounts[row["feature"]].drop_null().to_numpy()
        assert row["observed"] == len(sample)
        if len(sample):
            assert_within_rank_tolerance([row["estimate"]], sample, row["decile"] / 10)
        else:
            assert row["estimate"] is None


def test_approx_distinct_counts_on_edge_case_batches(spark, awkward_tables):
    records = run_sql(
        f"FROM {clean_accounts('scoring_batches')}", awkward_tables
    ).to_pylist()
    rows = collect_records(approx_distinct_values(spark, awkward_tables))
    assert len(rows) == 19 * len({row[BATCH] for row in records})
    for row in rows:
        column_values = [
            record[row["column_name"]]
            for record in records
            if record[BATCH] == row[BATCH]
        ]
        distinct_count = len(set(column_values) - {None})
        assert (row["observed"], row["varies"]) == (
            len(column_values) - column_values.count(None),
            distinct_count > 1,
        )
        assert row["distinct_estimate"] == (
            pytest.approx(distinct_count, rel=0.05, abs=2) if distinct_count else 0
        )


def test_high_cardinality_estimates_are_within_five_percent(spark):
    df = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS text", "id / 7D AS number"
    )
    number_profile, text_profile = collect_records(
        profile_distinct_values(df, ["text", "number"]), "column_name"
    )
    assert (
        number_profile["distinct_estimate"],
        text_profile["distinct_estimate"],
    ) == pytest.approx((300_000, 150_000), rel=0.05)
