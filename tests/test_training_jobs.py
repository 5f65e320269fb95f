"""Tests for the prepare, train, promote and retrain jobs: outputs, data leakage and restarts."""

import json
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from accountwatch.jobs import refit, retrain
from accountwatch.jobs.evaluate import evaluate_holdout
from accountwatch.jobs.prepare import prepare_features
from accountwatch.jobs.promote import promote_champion
from accountwatch.jobs.retrain import retrain_on_drift
from accountwatch.jobs.score import score_batches
from accountwatch.schema import LABEL, PROBABILITY
from tests.support import (
    generate_accounts,
    compute_pairwise_auc,
    collect_records,
    stop,
    write_parquet,
)

WEEKS = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(6)]


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    return write_parquet(
        tmp_path_factory.mktemp("snapshot"),
        "account_snapshots",
        generate_accounts(1000),
    )


def write_account_history(folder, flip_labels_from=None):
    """Write six weekly batches of 500 accounts, with 10x spend from week four and outcomes that lag by one week."""
    rows = generate_accounts(500 * len(WEEKS), seed=4)
    for index, row in enumerate(rows):
        week = WEEKS[index // 500]
        week_start = datetime.combine(week, time())
        row.update(
            row_id=index, outcome_id=index, batch_date=week, customer_id=f"NEW-{index}"
        )
        row.update(received_at=week_start, recorded_at=week_start + timedelta(weeks=1))
        row["monthly_spend"] *= 10 if week >= WEEKS[3] else 1
        row[LABEL] ^= flip_labels_from is not None and week >= flip_labels_from
    return write_parquet(folder, "scoring_batches", rows), write_parquet(
        folder, "account_outcomes", rows
    )


def test_refits_use_only_past_outcomes_and_are_reused_on_restart(
    spark, snapshot, tmp_path, monkeypatch
):
    def run_refit(name, flip_labels_from=None):
        sources = write_account_history(tmp_path / name, flip_labels_from)
        return collect_records(
            refit.refit_on_schedule(
                spark, snapshot, *sources, f"{tmp_path}/{name}/out"
            ),
            "row_id",
        )

    rows = run_refit("plain")
    assert {(row["fitted_on"], row["training_rows"]) for row in rows} == {
        (WEEKS[0], 1000),
        (WEEKS[4], 2500),
    }
    probabilities = [row[PROBABILITY] for row in rows]
    assert (
        compute_pairwise_auc(
            [row[LABEL] for row in generate_accounts(3000, seed=4)], probabilities
        )
        > 0.9
    )
    assert [
        row[PROBABILITY] for row in run_refit("flipped", WEEKS[3])
    ] == pytest.approx(probabilities, abs=1e-6)

    monkeypatch.setattr(refit, "fit_candidates", stop)
    assert run_refit("plain") == rows
