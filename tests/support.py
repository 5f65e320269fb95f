"""Helpers for building test tables and comparing results with SQL and brute-force references."""

import csv
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any, NoReturn

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from accountwatch.functions.features import NUMERIC_FEATURES
from accountwatch.plans.shared_sql import with_derived_features
from accountwatch.schema import CATEGORICAL_INPUTS, STORED_METRICS, TABLES

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["model_registry"]["test_metrics"]: pa.struct(
        [(name, pa.float64()) for name in STORED_METRICS]
    ),
}


def create_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing fields with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table_name].items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def frame(spark: SparkSession, table_name: str, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, records))


def write_parquet(
    output_dir: Path,
    table_name: str,
    records: Iterable[Record],
    name: str | None = None,
) -> str:
    """Write records to a single Parquet file and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{name or table_name}.parquet"
    pq.write_table(create_arrow_table(table_name, records), path)
    return str(path)


def store_csv(
    path: Path, records: Sequence[Record], without: Sequence[str] = ()
) -> str:
    """Write records to a single CSV file with a header and return its path."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file,
            [name for name in records[0] if name not in without],
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def stop(*args: Any, **kwargs: Any) -> NoReturn:
    """Raise ``InterruptedError`` to simulate an interrupted job or stub a step that must not run."""
    raise InterruptedError


def collect_records(df: DataFrame, *sort_cols: str) -> list[Record]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def generate_accounts(count: int, seed: int = 1) -> list[Record]:
    """Generate synthetic labelled accounts where poor support and low usage correlate with high risk."""
    rng = random.Random(seed)
    accounts = []
    for index in range(count):
        latent_risk = rng.random()
        tickets = round(12 * latent_risk * rng.uniform(0.6, 1.4))
        accounts.append(
            {
                "customer_id": f"ACC-{index:05d}",
                "account_age_months": rng.randint(0, 90),
                "monthly_spend": round(rng.lognormvariate(7, 1), 2),
                "contract_type": rng.choice(
                    ["monthly", "annual", "annual", "multi_year"]
                ),
                "region": rng.choice(["North", "South", "East"]),
                "customer_segment": rng.choice(["SMB", "Enterprise", "Strategic"]),
                "product_usage_score": round(
                    95 - 70 * latent_risk + rng.uniform(-12, 5), 1
                ),
                "support_ticket_count": tickets,
                "avg_response_time_hours": round(rng.uniform(0.5, 20), 2),
                "avg_resolution_time_hours": round(rng.uniform(10, 90), 2),
                "satisfaction_score": round(
                    4.6 - 2.8 * latent_risk + rng.uniform(-0.4, 0.4), 1
                ),
                "failed_interactions": rng.randint(0, tickets // 2),
                "previous_escalations": rng.randint(0, tickets // 4),
                "renewal_due_days": rng.randint(-20, 300),
                "renewal_status": rng.choice(
                    ["overdue", "due_soon", "upcoming", "not_due"]
                ),
                "severity_low_count": tickets // 2,
                "severity_medium_count": tickets // 4,
                "severity_high_count": rng.randint(0, tickets // 2),
                "severity_critical_count": rng.randint(0, tickets // 5),
                "risk_label": int(latent_risk + rng.gauss(0, 0.08) > 0.75),
            }
        )
    return accounts


def load_account_features(tables_dir: str) -> pd.DataFrame:
    """Load the account snapshot with derived features, ordered by customer ID."""
    return run_sql(
        f"FROM {with_derived_features('account_snapshots')} ORDER BY customer_id",
        tables_dir,
    ).to_pandas()


def build_design_matrix(accounts: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Impute, standardise and one-hot encode ``accounts`` using statistics from ``train``.

    Output columns are keyed by (feature, category).
    """
    columns = {}
    for name in NUMERIC_FEATURES:
        observed = train[name].dropna().astype(float)
        median = observed.median() if len(observed) else 0.0
        imputed = train[name].astype(float).fillna(median)
        scaled = (accounts[name].astype(float).fillna(median) - imputed.mean()) / (
            imputed.std(ddof=0) or 1.0
        )
        columns[name, ""] = scaled * bool(len(observed))
    for name in CATEGORICAL_INPUTS:
        for category in sorted(train[name].dropna().unique()):
            columns[name, category] = (
                accounts[name].fillna(train[name].mode().min()) == category
            ).astype(float)
    return pd.DataFrame(columns)


def compute_pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def fit_logistic_newton(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0, penalty: float = 0.0
) -> np.ndarray:
    """Fit logistic regression with damped Newton steps and return the coefficients followed by the intercept.

    Minimises weighted log loss plus ``penalty / 2`` times the sum of squared coefficients.
    """
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    ridge = np.diag([*(penalty / scale**2), 0])
    params = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ params)
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + ridge
        params -= (
            np.linalg.solve(hessian, design.T @ (weight * (p - y)) + ridge @ params) / 2
        )
    coefficients = params[:-1] / scale
    return np.append(coefficients, params[-1] - coefficients @ mean)


def assert_within_rank_tolerance(
    estimates: Sequence[float], sample: np.ndarray, quantile: float
) -> None:
    """Assert that at least one estimate is a sample value within 0.1% rank error of the quantile."""
    min_rank = (quantile - 0.001) * len(sample) - 1
    max_rank = (quantile + 0.001) * len(sample) + 1
    assert any(
        x in sample
        and np.sum(sample < x) <= max_rank
        and np.sum(sample <= x) >= min_rank
        for x in estimates
    )


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, tables_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows in any order, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    scalar_fields = sorted(
        (field for field in actual.schema if not pa.types.is_nested(field.type)),
        key=_is_double,
    )
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def _is_double(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)


def _values_match(found: Any, wanted: Any) -> bool:
    if found is None or wanted is None:
        return found is wanted
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
