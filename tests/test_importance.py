"""Tests for permutation importance on tables that must not be collected to the driver."""

import random

import pytest

from accountwatch.models import importance
from accountwatch.models.model import RiskModel, Term
from tests.support import frame, generate_accounts, collect_records

MODEL = RiskModel(
    "by usage", "linear", (Term(1, "product_usage_score", "", 50.0, 50.0, 20.0, -1.0),)
)


@pytest.fixture(scope="module")
def accounts(spark):
    return frame(spark, "account_snapshots", generate_accounts(200))


def test_accounts_are_not_broadcast_even_below_auto_broadcast_threshold(
    accounts, configured
):
    configured("spark.sql.autoBroadcastJoinThreshold", "1g")
    ranking_df = importance.permutation_importance(accounts, MODEL)
    assert len(ranking_df.collect()) == 18
    assert "Broadcast" not in ranking_df._jdf.queryExecution().executedPlan().toString()


def test_ranking_is_independent_of_score_range_count(accounts, monkeypatch):
    expected = collect_records(
        importance.permutation_importance(accounts, MODEL), "rank_no"
    )
    monkeypatch.setattr(importance, "_SCORES_PER_RANGE", 70)
    assert (
        collect_records(importance.permutation_importance(accounts, MODEL), "rank_no")
        == expected
    )
