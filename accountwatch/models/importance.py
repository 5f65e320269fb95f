"""Permutation feature importance: the drop in a model's ROC-AUC when one input is randomly permuted."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.models.model import RiskModel
from accountwatch.models.scoring import add_probability
from accountwatch.operators.ordering import number_rows
from accountwatch.operators.reshape import FEATURE_NO, feature_name
from accountwatch.operators.roc import roc_auc
from accountwatch.schema import ID, LABEL, PROBABILITY, REQUIRED_INPUTS
from accountwatch.sources.workspace import checkpoint

REPEATS = 5
SEED = 42

_UNSHUFFLED = -1

# Each account is scored about 90 times, so input size in bytes is a poor estimate of task cost.
_ACCOUNTS_PER_TASK = 20_000
_SCORES_PER_RANGE = 250_000


def permutation_importance(
    accounts: DataFrame, model: RiskModel, repeats: int = REPEATS, seed: int = SEED
) -> DataFrame:
    """Return one row per input with the exact ROC-AUC on the labelled accounts and its mean with that input permuted.

    ``importance`` is the drop in AUC, and ``rank_no`` ranks it in descending order. Derived features are recomputed
    from the permuted input. The permutations depend only on the rows and the seed.
    """
    if repeats < 1:
        raise ValueError(
            f"Inputs have to be shuffled at least once, not {repeats} times"
        )
    size = accounts.count()
    scores = add_probability(_permute_features(accounts, size, repeats, seed), model)
    aucs = roc_auc(
        scores, [FEATURE_NO, "repeat"], borders=_score_boundaries(accounts, size, model)
    )
    # Average the exact pair counts so that an input with no effect gets exactly the baseline AUC.
    auc_sql = "double(avg(2 * won_pairs + tied_pairs)) / (2D * max(positives) * max(negatives)) AS shuffled_auc"
    mean_aucs = aucs.groupBy(FEATURE_NO).agg(F.expr(auc_sql))

    # From here on there is one row per input.
    baseline_auc = F.expr(
        f"max(if({FEATURE_NO} = {_UNSHUFFLED}, shuffled_auc, null)) OVER ()"
    )
    feature_aucs = mean_aucs.withColumn("baseline_auc", baseline_auc).where(
        f"{FEATURE_NO} <> {_UNSHUFFLED}"
    )
    return feature_aucs.withColumn("feature", feature_name(REQUIRED_INPUTS)).selectExpr(
        "feature",
        "baseline_auc",
        "shuffled_auc",
        "baseline_auc - shuffled_auc AS importance",
        "row_number() OVER (ORDER BY baseline_auc - shuffled_auc DESC, feature) AS rank_no",
    )


def _score_boundaries(accounts: DataFrame, size: int, model: RiskModel) -> list[float]:
    """Return baseline score quantiles as range boundaries. They only balance the load and do not affect the AUC."""
    num_ranges = math.ceil(size / _SCORES_PER_RANGE)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        add_probability(accounts, model).approxQuantile(
            PROBABILITY, quantiles, 0.1 / num_ranges
        )
        if quantiles
        else []
    )


def _permute_features(
    accounts: DataFrame, size: int, repeats: int, seed: int
) -> DataFrame:
    """Return each original account, plus one copy per repeat and input with that input taken from a donor account.

    Accounts are numbered in several random orders. An account's donor is the one with the same row number in another
    order, so each repeat is a true permutation and a single join covers all inputs.
    """
    copies = accounts.select(
        F.struct(ID, LABEL, *REQUIRED_INPUTS).alias("account"),
        F.expr(f"explode(sequence(0, {repeats:d})) AS repeat"),
    )
    hashed = copies.withColumn("draw", F.xxhash64(F.lit(seed), "repeat", "account"))
    numbered = checkpoint(
        number_rows(hashed, ["draw", f"account.{ID}"], "place", ["repeat"]).drop("draw")
    )
    num_partitions = max(
        math.ceil(size / _ACCOUNTS_PER_TASK),
        accounts.sparkSession.sparkContext.defaultParallelism,
    )
    originals = (
        numbered.where("repeat = 0")
        .selectExpr("place", "account AS own")
        .repartition(num_partitions, "place")
    )
    donors = numbered.withColumnRenamed("account", "donor").repartition(
        num_partitions, "place"
    )
    # Force a sort-merge join: Spark underestimates the exploded size and would broadcast all accounts via the driver.
    pairs = originals.hint("merge").join(donors, "place")

    feature_no = F.expr(
        f"explode(if(repeat = 0, array({_UNSHUFFLED}), sequence(0, {len(REQUIRED_INPUTS) - 1})))"
    )
    inputs = (
        f"if({FEATURE_NO} = {i}, donor.{name}, own.{name}) AS {name}"
        for i, name in enumerate(REQUIRED_INPUTS)
    )
    return pairs.withColumn(FEATURE_NO, feature_no).selectExpr(
        FEATURE_NO, "repeat", f"own.{LABEL}", *inputs
    )
