"""Tests for the correlation matrix with input split across many Arrow batches."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from accountwatch.operators.correlation import correlation_matrix
from tests.support import collect_records


def test_merges_batches_with_missing_values_large_offsets_and_per_batch_constants(
    spark, configured
):
    configured("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    row_index = np.arange(300)
    noise = np.random.default_rng(1).integers(100, size=300)
    columns = {
        "plain": row_index + noise * 1.0,
        "steps": row_index // 150 * 1.0,
        "early": np.where(row_index < 150, noise, np.nan),
        "late.one": np.where(row_index < 150, np.inf, noise),
        "constant": np.full(300, 0.1),
    }
    reference_pdf = pd.DataFrame(columns | {"constant": 0}).replace(np.inf, np.nan)
    df = spark.createDataFrame(pa.table(columns | {"plain": columns["plain"] + 1e9}))
    cells = collect_records(correlation_matrix(df, list(columns)))
    assert len(cells) == 25
    for cell in cells:
        a, b = cell["feature_a"], cell["feature_b"]
        expected = reference_pdf.corr().loc[a, b]
        assert cell["pairs"] == (reference_pdf[a] + reference_pdf[b]).count()
        assert cell["correlation"] == (
            None if np.isnan(expected) else pytest.approx(expected, abs=1e-9)
        )
