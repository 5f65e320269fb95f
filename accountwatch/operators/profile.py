"""Data profiling: missing values, distinct counts, deciles, histograms and label distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.features import renewal_status
from accountwatch.functions.literals import quote_identifier, sql_text
from accountwatch.functions.stability import category_label
from accountwatch.operators.features import null_non_finite
from accountwatch.operators.histograms import equal_width_histogram
from accountwatch.operators.ordering import rank_summary
from accountwatch.operators.quantiles import INNER_DECILES, compute_approx_quantiles
from accountwatch.operators.reshape import FEATURE_NO, feature_name, unpivot_numeric
from accountwatch.schema import BATCH, LABEL

# The inputs whose distributions are charted.
CHARTED_INPUTS = (
    "account_age_months",
    "monthly_spend",
    "product_usage_score",
    "support_ticket_count",
    "avg_resolution_time_hours",
    "satisfaction_score",
    "failed_interactions",
    "previous_escalations",
)

# 2 ** 14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# Each task emits one sketch per group. Merge them in two stages so that no single task receives them all.
_SKETCHES_PER_MERGE = 1_000


def profile_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, null count, NaN/infinite count and missing share per group and column."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("double", "float")}

    def build_counts_sql(name: str) -> str:
        non_finite_count = (
            f"count_if(abs({quote_identifier(name)}) >= double('inf'))"
            if name in float_columns
            else "0L"
        )
        null_count = f"count(*) - count({quote_identifier(name)})"
        return f"count(*) AS row_count, {null_count} AS null_rows, {non_finite_count} AS non_finite_rows"

    profile = _aggregate_per_column(
        df, by, {name: build_counts_sql(name) for name in columns}
    )
    return profile.withColumn(
        "missing_share", F.expr("try_divide(null_rows + non_finite_rows, row_count)")
    )


def profile_distinct_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-missing count, approximate distinct count and an exact non-constant flag per group and column."""

    def build_partial_agg(name: str) -> Column:
        sketch = f"hll_sketch_agg(if({name} IS NULL, null, xxhash64({name})), {_SKETCH_BITS}) AS sketch"
        return F.expr(
            f"struct(count({name}) AS observed, {sketch}, min({name}) AS lo, max({name}) AS hi) AS {name}"
        )

    def build_merge_sql(name: str) -> str:
        return f"""sum({name}.observed) AS observed,
                   hll_sketch_estimate(hll_union_agg({name}.sketch)) AS distinct_estimate,
                   nvl(min({name}.lo) < max({name}.hi), false) AS varies"""

    sharded = null_non_finite(df).withColumn(
        "_shard", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    )
    sketches = sharded.groupBy(*by, "_shard").agg(
        *(build_partial_agg(quote_identifier(name)) for name in columns)
    )
    return _aggregate_per_column(
        sketches,
        by,
        {name: build_merge_sql(quote_identifier(name)) for name in columns},
    )


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per group and column."""
    structs = ", ".join(
        f"struct({sql_text(name)} AS column_name, {fields})"
        for name, fields in agg_exprs.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({structs}) AS measured"))
        .selectExpr(*by, "inline(measured)")
    )


def compute_approx_deciles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute approximate deciles as nine rows per feature; decile 5 is the median."""
    quantiles = compute_approx_quantiles(
        unpivot_numeric(df, features), [FEATURE_NO], INNER_DECILES
    )
    deciles = quantiles.withColumns(
        {"feature": feature_name(features), "decile": F.expr("explode(sequence(1, 9))")}
    )
    return deciles.selectExpr(
        "feature", "decile", "observed", "get(quantiles, decile - 1) AS estimate"
    )


def compute_feature_histograms(
    accounts: DataFrame, features: Sequence[str] = CHARTED_INPUTS, num_bins: int = 30
) -> DataFrame:
    """Count accounts in equal-width bins over each feature's range."""
    counts = equal_width_histogram(
        unpivot_numeric(accounts, features), [FEATURE_NO], "value", num_bins
    )
    histograms = counts.withColumn("feature", feature_name(features))
    return histograms.selectExpr(
        "feature", "bin", "lower_edge", "upper_edge", "count AS accounts"
    )


def compute_label_distribution(accounts: DataFrame) -> DataFrame:
    """Compute each label's account count, share and balanced class weight for training."""
    counts = accounts.selectExpr(
        "count(*) AS n",
        f"count_if({LABEL} = 0) AS low",
        f"count_if({LABEL} = 1) AS high",
    )
    label_counts = counts.selectExpr(
        "n",
        f"stack(2, 0, 'Low risk', low, 1, 'High risk', high) AS ({LABEL}, label_name, accounts)",
    )
    return label_counts.where("accounts > 0").selectExpr(
        LABEL,
        "label_name",
        "accounts",
        "accounts / n AS share",
        "n / (2 * accounts) AS class_weight",
    )


def compute_risk_rates(
    accounts: DataFrame, segment_column: str = "customer_segment"
) -> DataFrame:
    """Rank segments by their share of high-risk accounts. Accounts with a null segment form a separate group."""
    count_exprs = F.expr("count(*) AS accounts"), F.expr(
        f"count_if({LABEL} = 1) AS high_risk"
    )
    rates = (
        accounts.groupBy(segment_column)
        .agg(*count_exprs)
        .withColumn("risk_rate", F.expr("high_risk / accounts"))
    )
    ranked = rank_summary(
        rates, [F.desc("risk_rate"), F.asc_nulls_last(segment_column)], "rank_no"
    )
    return ranked.select("rank_no", *rates.columns)


def audit_renewal_status(batches: DataFrame) -> DataFrame:
    """Count each batch's rows by stored renewal status and the status derived from ``renewal_due_days``."""
    grouped = batches.withColumn("derived", renewal_status("renewal_due_days")).groupBy(
        BATCH,
        category_label("renewal_status").alias("stored_status"),
        category_label("derived").alias("derived_status"),
    )
    counts = grouped.agg(F.expr("count(*) AS row_count"))
    return counts.withColumn("agrees", F.expr("stored_status = derived_status"))
