"""Explain model scores as per-feature contributions to the log-odds.

A linear model's log-odds are its intercept plus these contributions. For trees, a feature's contribution is the drop
in log-odds when only that feature is replaced by its fill value; these need not be additive, since features interact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.bands import DEFAULT_BANDS, Bands
from accountwatch.functions.literals import sql_text
from accountwatch.models.model import FOREST, TREE_KINDS, RiskModel
from accountwatch.models.scoring import round_probability, contributions, probability
from accountwatch.models.trees import tree_count, tree_sums
from accountwatch.operators.features import add_features
from accountwatch.operators.reshape import FEATURE_NO, prevent_inlining, feature_name
from accountwatch.schema import BATCH, PROBABILITY

DEFAULT_REASON_COUNT = 3

# A forest can predict exactly 0 or 1, so clip probabilities by this margin to keep the log-odds finite.
_PROBABILITY_EPSILON = 1e-6


def risk_reasons(
    accounts: DataFrame,
    model: RiskModel,
    keep_cols: Sequence[str],
    bands: Bands = DEFAULT_BANDS,
    top_n: int = DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Return the features with the largest positive contributions for each row in the high band, ranked from 1."""
    rounded_probability = round_probability(probability(accounts.sparkSession, model))
    scored = add_features(accounts).withColumn(
        PROBABILITY, prevent_inlining(rounded_probability)
    )
    features, contribs = _contributions(accounts.sparkSession, model)
    high_risk = scored.where(F.col(PROBABILITY) >= bands.high).select(
        *keep_cols, PROBABILITY, contribs.alias("parts")
    )
    structs = (
        f"struct(-parts[{i}] AS relief, {sql_text(name)} AS feature)"
        for i, name in enumerate(features)
    )
    top_reasons_sql = f"posexplode(slice(sort_array(array({', '.join(structs)})), 1, {top_n:d})) AS (place, reason)"
    reasons = high_risk.selectExpr(*keep_cols, PROBABILITY, top_reasons_sql).where(
        "reason.relief < 0"
    )
    return reasons.selectExpr(
        *keep_cols,
        PROBABILITY,
        "place + 1 AS rank_no",
        "reason.feature",
        "-reason.relief AS contribution",
    )


def drift_impact(
    baseline: DataFrame, batches: DataFrame, model: RiskModel
) -> DataFrame:
    """Return the shift in each feature's mean contribution between the baseline and each batch.

    Unlike the stability index, this shows whether drift affects the model's scores, and in which direction. For a
    linear model, a batch's shifts sum to the total change in its mean log-odds.
    """
    features, contribs = _contributions(batches.sparkSession, model)

    def compute_means(
        df: DataFrame, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        means_expr = F.expr(
            f"array({', '.join(f'avg(parts[{i}])' for i in range(len(features)))}) AS means"
        )
        grouped = (
            add_features(df)
            .select(*group_cols, contribs.alias("parts"))
            .groupBy(*group_cols)
        )
        return grouped.agg(means_expr).select(
            *group_cols, F.posexplode("means").alias(FEATURE_NO, output_col)
        )

    joined = compute_means(batches, [BATCH], "current_mean").join(
        compute_means(baseline, [], "reference_mean"), FEATURE_NO
    )
    return joined.withColumn("feature", feature_name(features)).selectExpr(
        BATCH,
        "feature",
        "reference_mean",
        "current_mean",
        "current_mean - reference_mean AS log_odds_shift",
    )


def _contributions(spark: SparkSession, model: RiskModel) -> tuple[list[str], Column]:
    """Return the feature names and an array column of their contributions. Input rows need ``add_features`` first."""
    if model.kind not in TREE_KINDS:
        contribs = contributions(model)
        return list(contribs), F.expr(f"array({', '.join(contribs.values())})")

    def to_log_odds(tree_sum: Column) -> Column:
        if model.kind != FOREST:
            return tree_sum
        prob = F.least(
            F.greatest(tree_sum / tree_count(model.nodes), F.lit(_PROBABILITY_EPSILON)),
            F.lit(1 - _PROBABILITY_EPSILON),
        )
        return F.log(prob / (1 - prob))

    features = list(dict.fromkeys(term.feature for term in model.terms))
    sums = tree_sums(spark, model.nodes, model.terms, features)
    full_sums = F.array_repeat(sums[0], len(features))
    ablated_sums = F.slice(sums, 2, len(features))
    return features, F.zip_with(
        full_sums,
        ablated_sums,
        lambda full, ablated: to_log_odds(full) - to_log_odds(ablated),
    )
