"""Tests for ROC AUC, threshold tuning and calibration against brute-force reference implementations."""

import numpy as np
import pytest

from accountwatch.functions.metrics import floor_thousandths
from accountwatch.operators.evaluation import (
    MODEL,
    best_thresholds,
    scorecard,
    sweep_thresholds,
)
from accountwatch.plans.evaluation import approx_roc_auc, probability_calibration
from accountwatch.schema import LABEL, PROBABILITY
from accountwatch.sources.readers import read_table
from tests.support import (
    frame,
    fit_logistic_newton,
    compute_pairwise_auc,
    collect_records,
    run_sql,
    sigmoid,
)


def held_out(folder):
    """Return label and probability arrays keyed by (model, split)."""
    sql = f"SELECT model_name, split, list({LABEL}) AS y, list({PROBABILITY}) AS p FROM holdout_scores GROUP BY ALL"
    groups = run_sql(sql, folder).to_pylist()
    return {
        (group[MODEL], group["split"]): (np.array(group["y"]), np.array(group["p"]))
        for group in groups
    }


def create_scores_df(spark, **models):
    """Build identical validation and test splits from each model's (label, probability) pairs."""
    rows = [
        {MODEL: name, "split": split, LABEL: label, PROBABILITY: probability}
        for name, pairs in models.items()
        for split in ("validation", "test")
        for label, probability in pairs
    ]
    return frame(spark, "holdout_scores", rows)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_auc_is_within_tolerance_even_for_clustered_scores(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    rows = {
        (row[MODEL], row["split"]): row
        for row in collect_records(approx_roc_auc(spark, folder))
    }
    for group, (labels, probabilities) in held_out(folder).items():
        assert (rows[group]["positives"], rows[group]["negatives"]) == (
            sum(labels),
            sum(1 - labels),
        )
        assert rows[group]["auc_estimate"] == pytest.approx(
            compute_pairwise_auc(labels, probabilities), abs=0.002
        )


def test_floor_thousandths_is_exact_at_threshold_boundaries(spark):
    edges_df = spark.range(1, 1001).selectExpr(
        "id", "id / 1000D AS edge", "edge * (1 - 2.3E-16) AS below"
    )
    floored_df = edges_df.select(
        "id",
        floor_thousandths("edge").alias("on"),
        floor_thousandths("below").alias("under"),
    )
    assert floored_df.where("on <> id OR under <> id - 1").isEmpty()


def test_default_threshold_is_kept_unless_outperformed(spark):
    scores_df = create_scores_df(
        spark, content=[(0, 0.2), (1, 0.8)], shifted=[(0, 0.6), (1, 0.8)]
    )
    default_row, shifted_row = collect_records(
        best_thresholds(sweep_thresholds(scores_df)), MODEL
    )
    assert (default_row["threshold"], shifted_row["threshold"]) == (0.5, 0.605)


def test_model_ranking_breaks_ties_by_preference_and_ignores_test_split(spark):
    pairs = [(0, 0.2), (1, 0.8)]
    scores_df = create_scores_df(spark, a=pairs, b=pairs, c=pairs)
    scores_df = scores_df.union(
        create_scores_df(spark, c=[(0, 0.99), (1, 0.01)]).where("split = 'test'")
    )
    ranking = collect_records(scorecard(scores_df, preference=["c"]), "rank_no")
    assert [(row[MODEL], row["test_f1"]) for row in ranking] == [
        ("c", 0.5),
        ("a", 1.0),
        ("b", 1.0),
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_calibration_matches_reference_platt_scaling(spark, request, tables):
    def log_odds(probabilities):
        clipped = np.clip(probabilities, 1e-6, 0.999999)
        return np.log(clipped / (1 - clipped))

    folder = request.getfixturevalue(tables)
    groups = held_out(folder)
    rows = collect_records(probability_calibration(spark, folder))
    assert {row[MODEL] for row in rows} == {name for name, _ in groups}
    for row in rows:
        labels, probabilities = groups[row[MODEL], "validation"]
        targets = np.where(
            labels, (sum(labels) + 1) / (sum(labels) + 2), 1 / (sum(1 - labels) + 2)
        )
        if np.ptp(probabilities):
            slope, intercept = fit_logistic_newton(
                log_odds(probabilities)[:, None], targets
            )
        else:
            slope, intercept = 0.0, log_odds(targets.mean())
        assert (row["slope"], row["intercept"]) == pytest.approx(
            (slope, intercept), rel=1e-3
        )

        labels, probabilities = groups[row[MODEL], "test"]
        calibrated = sigmoid(row["slope"] * log_odds(probabilities) + row["intercept"])
        assert row["brier_before"] == pytest.approx(
            np.mean((probabilities - labels) ** 2)
        )
        assert row["brier_after"] == pytest.approx(
            np.mean((calibrated - labels) ** 2), rel=1e-3
        )
