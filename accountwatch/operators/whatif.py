"""What-if batches: random account samples and stress scenarios with degraded support and usage metrics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.numeric import random_sort_key, round_fast, uniform
from accountwatch.functions.rules import DEFAULT_VALUES
from accountwatch.operators.features import null_non_finite
from accountwatch.operators.ordering import rank_summary
from accountwatch.schema import ID, INPUTS
from accountwatch.validation import require_probability

SEED = 2026
SAMPLE_SIZE = 750
STRESSED_SHARE = 0.28


class _CountIncrease(NamedTuple):
    least: int
    most: int

    def amount(self, uniform_sample: Column) -> Column:
        return (self.least + uniform_sample * (self.most - self.least + 1)).cast("int")


class _ScoreDecrease(NamedTuple):
    least: float
    most: float
    floor: float
    ceiling: float

    def amount(self, uniform_sample: Column) -> Column:
        return self.least + uniform_sample * (self.most - self.least)


# Ranges for a stressed row's count increases and score decreases, plus the bounds that scores are clamped to.
_COUNT_INCREASES = {
    "support_ticket_count": _CountIncrease(1, 4),
    "failed_interactions": _CountIncrease(0, 2),
}
_SCORE_DECREASES = {
    "satisfaction_score": _ScoreDecrease(0.1, 0.8, 1.0, 5.0),
    "product_usage_score": _ScoreDecrease(2.0, 12.0, 1.0, 100.0),
}
STRESSED_INPUTS = (*_COUNT_INCREASES, *_SCORE_DECREASES)


def sample_accounts(
    accounts: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample accounts deterministically without replacement, dropping labels and assigning new ids."""
    sort_keys = [random_sort_key("source_customer_id", seed), "source_customer_id"]
    sampled = (
        accounts.select(F.col(ID).alias("source_customer_id"), *INPUTS)
        .orderBy(*sort_keys)
        .limit(size)
    )
    numbered = rank_summary(null_non_finite(sampled), sort_keys, "number")
    return numbered.select(
        F.format_string("NEW-%06d", "number").alias(ID), *sampled.columns
    )


def apply_random_stress(
    df: DataFrame, key: str, fraction: float = STRESSED_SHARE, seed: int = SEED
) -> DataFrame:
    """Stress a random fraction of rows and flag them as ``shifted``. Selection and amounts depend only on key and seed."""
    require_probability(fraction, "The stressed share")
    changes = enumerate((_COUNT_INCREASES | _SCORE_DECREASES).items(), start=1)
    amounts = {
        name: change.amount(uniform(key, seed, stream))
        for stream, (name, change) in changes
    }
    flagged = null_non_finite(df).withColumn(
        "shifted", uniform(key, seed, 0) < fraction
    )
    return flagged.withColumns(
        {
            name: F.when(F.col("shifted"), _stress_column(name, amount)).otherwise(
                F.col(name)
            )
            for name, amount in amounts.items()
        }
    )


def apply_max_stress(df: DataFrame) -> DataFrame:
    """Apply the maximum stress to every row. Scores are rounded to remove floating-point error, so 4.4 - 0.8 gives 3.6."""
    stressed_columns = {
        name: _stress_column(name, F.lit(change.most))
        for name, change in (_COUNT_INCREASES | _SCORE_DECREASES).items()
    }
    return (
        null_non_finite(df)
        .withColumns(stressed_columns)
        .withColumns({name: round_fast(name, 9) for name in _SCORE_DECREASES})
    )


def _stress_column(name: str, amount: Column) -> Column:
    base_value = F.coalesce(name, F.lit(DEFAULT_VALUES.get(name, 0)))
    if name in _COUNT_INCREASES:
        return base_value + amount
    return F.least(
        F.greatest(base_value - amount, F.lit(_SCORE_DECREASES[name].floor)),
        F.lit(_SCORE_DECREASES[name].ceiling),
    )
