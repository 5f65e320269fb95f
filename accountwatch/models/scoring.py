"""Account scoring. Each model compiles to a single column expression, so scoring needs no join or shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.bands import DEFAULT_BANDS, Bands
from accountwatch.functions.features import DERIVED_FEATURES
from accountwatch.functions.literals import sql_double, quote_identifier, sql_text
from accountwatch.functions.numeric import sigmoid
from accountwatch.models.model import BOOSTED, FOREST, LINEAR, RiskModel, Term
from accountwatch.models.trees import tree_count, tree_sums
from accountwatch.operators.features import add_features
from accountwatch.operators.predictions import with_bands
from accountwatch.operators.whatif import apply_max_stress
from accountwatch.schema import (
    BATCH,
    CATEGORICAL_INPUTS,
    ID,
    LABEL,
    PREDICTION_COLUMNS,
    PROBABILITY,
    REQUIRED_INPUTS,
)
from accountwatch.validation import require_columns


def probability(spark: SparkSession, model: RiskModel) -> Column:
    """Return the model's unrounded high-risk probability. Requires the columns from ``add_features``."""
    if model.kind == LINEAR:
        return sigmoid(linear_margin(model))
    if model.kind == FOREST:
        return tree_sums(spark, model.nodes, model.terms)[0] / tree_count(model.nodes)
    if model.kind == BOOSTED:
        return sigmoid(model.intercept + tree_sums(spark, model.nodes, model.terms)[0])
    raise ValueError(
        f"Model {model.name!r} is of type {model.kind!r}, which cannot be applied here; roll it back"
    )


def linear_margin(model: RiskModel) -> Column:
    """Return the log-odds of a linear model."""
    return F.expr(
        " + ".join([sql_double(model.intercept), *contributions(model).values()])
    )


def contributions(model: RiskModel) -> dict[str, str]:
    """Return a SQL expression for each feature's contribution to a linear model's log-odds."""
    if model.kind != LINEAR:
        raise ValueError(
            f"Only a linear model splits into contributions, but {model.name!r} is of type {model.kind!r}"
        )
    terms_by_feature = defaultdict(list)
    for term in model.terms:
        terms_by_feature[term.feature].append(term)
    return {
        feature: (
            _categorical_contribution
            if feature in CATEGORICAL_INPUTS
            else _numeric_contribution
        )(quote_identifier(feature), terms)
        for feature, terms in terms_by_feature.items()
    }


def _numeric_contribution(column: str, terms: Sequence[Term]) -> str:
    return " + ".join(
        f"(coalesce(double({column}), {sql_double(term.fill)}) - {sql_double(term.center)})"
        f" * {sql_double(term.weight / term.scale)}"
        for term in terms
    )


def _categorical_contribution(column: str, terms: Sequence[Term]) -> str:
    """Build SQL that looks up the total contribution of a feature's one-hot terms in a precomputed map."""
    null_effect = sum(
        term.weight * (term.fill - term.center) / term.scale for term in terms
    )
    unseen_effect = sum(term.weight * -term.center / term.scale for term in terms)
    effects = dict.fromkeys((term.category for term in terms), unseen_effect)
    for term in terms:
        effects[term.category] += term.weight / term.scale
    map_entries = ", ".join(
        f"{sql_text(category)}, {sql_double(effect)}"
        for category, effect in effects.items()
    )
    return f"if({column} IS NULL, {sql_double(null_effect)}, coalesce(map({map_entries})[{column}], {sql_double(unseen_effect)}))"


def round_probability(raw_probability: Column) -> Column:
    """Round a probability to six decimal places, the precision used for output and risk banding."""
    return F.rint(raw_probability * 1e6) / 1e6


def add_probability(
    accounts_df: DataFrame, model: RiskModel, output_col: str = PROBABILITY
) -> DataFrame:
    """Add the model's unrounded probability. NaN and infinite input values are replaced with null."""
    scored_df = add_features(accounts_df).withColumn(
        output_col, probability(accounts_df.sparkSession, model)
    )
    return scored_df.drop(*DERIVED_FEATURES)


def score_accounts(
    accounts_df: DataFrame, model: RiskModel, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Return each row's ID, probability, band and action, followed by its other columns except the label."""
    require_columns(accounts_df.columns, (ID, *REQUIRED_INPUTS), "Scoring data")
    passthrough_cols = [
        quote_identifier(name)
        for name in accounts_df.columns
        if name not in (*PREDICTION_COLUMNS, LABEL)
    ]
    scored_df = add_features(accounts_df).withColumn(
        PROBABILITY, round_probability(probability(accounts_df.sparkSession, model))
    )
    return with_bands(scored_df, bands).selectExpr(
        *PREDICTION_COLUMNS, *passthrough_cols
    )


def score_with_models(
    accounts_df: DataFrame, models: Mapping[str | int, RiskModel], key_col: str
) -> DataFrame:
    """Score in a single pass, returning one row per account and model with its key and unrounded probability."""
    if not models:
        return accounts_df.withColumns(
            {key_col: F.lit(None), PROBABILITY: F.lit(None).cast("double")}
        ).where("false")
    score_structs = (
        F.struct(
            F.lit(model_key).alias(key_col),
            probability(accounts_df.sparkSession, model).alias(PROBABILITY),
        )
        for model_key, model in models.items()
    )
    return (
        add_features(accounts_df)
        .select("*", F.inline(F.array(*score_structs)))
        .drop(*DERIVED_FEATURES)
    )


def band_disagreement(
    accounts_df: DataFrame,
    production: RiskModel,
    challengers: Sequence[RiskModel],
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Count rows by production band and challenger band for each challenger model."""
    scored_df = score_with_models(
        add_probability(accounts_df, production, "production"),
        {model.version: model for model in challengers},
        "version",
    )
    pairs_df = scored_df.select(
        F.col("version").cast("bigint").alias("challenger_version"),
        round_probability(F.col("production")).alias("production"),
        round_probability(F.col(PROBABILITY)).alias("challenger"),
    )
    score_cols = ("production", "challenger")
    grouped = pairs_df.groupBy(
        "challenger_version",
        *(bands.of(name).alias(f"{name}_band") for name in score_cols),
    )
    return grouped.agg(
        F.expr("count(*) AS row_count"),
        *(F.expr(f"avg({name}) AS {name}_mean") for name in score_cols),
    )


def stress_impact(
    batches_df: DataFrame, model: RiskModel, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Count each batch's rows by risk band before and after applying the maximum stress scenario."""
    rounded_probability = round_probability(probability(batches_df.sparkSession, model))
    baseline_df = (
        add_features(batches_df)
        .withColumn("before", rounded_probability)
        .select(BATCH, *REQUIRED_INPUTS, "before")
    )
    stressed_df = add_features(apply_max_stress(baseline_df)).withColumn(
        "after", rounded_probability
    )
    score_cols = ("before", "after")
    grouped = stressed_df.groupBy(
        BATCH, *(bands.of(name).alias(f"band_{name}") for name in score_cols)
    )
    return grouped.agg(
        F.expr("count(*) AS row_count"),
        *(F.expr(f"avg({name}) AS mean_{name}") for name in score_cols),
    )
