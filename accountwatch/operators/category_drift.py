"""Categorical drift: the population stability index (PSI) over the union of baseline and current categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.numeric import share
from accountwatch.functions.stability import category_label, psi_term, severity
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.reshape import FEATURE_NO, feature_name, unpivot_categorical
from accountwatch.session import run_concurrently


def unpivot_categories(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``category`` per input row and feature, labelling nulls as 'missing'."""
    return unpivot_categorical(df, features, id_cols).withColumn(
        "category", category_label("category")
    )


def count_categories(
    categories_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows by period, feature and category."""
    return categories_df.groupBy(*group_cols, FEATURE_NO, "category").count()


def compare_counts(
    baseline: Lookup, current: Lookup, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Full outer join two ``count_categories`` results, returning each category's row counts and shares."""
    keys = [*group_cols, FEATURE_NO]
    # Repeat the baseline categories for every period so that those absent from it appear with a share of 0.
    baseline_shares = Lookup(_with_shares(baseline, (), "reference"), baseline.small)
    expected_df = baseline_shares.with_totals(
        current.frame.select(*keys).distinct(), [FEATURE_NO]
    )
    joined_df = expected_df.join(
        _with_shares(current, group_cols, "current"), [*keys, "category"], "full"
    )
    return joined_df.fillna(
        0, ["reference_rows", "current_rows", "reference_share", "current_share"]
    )


def category_shares(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compare two DataFrames' category distributions with ``compare_counts``, scanning each input once."""
    return compare_counts(
        *_count_both(baseline_df, current_df, features, group_cols), group_cols
    )


def category_psi(
    shares_df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate baseline and current category shares into one PSI score per period and feature."""
    psi_df = shares_df.groupBy(*group_cols, FEATURE_NO).agg(
        F.expr("sum(reference_rows) AS reference_rows"),
        F.expr("sum(current_rows) AS current_rows"),
        F.sum(psi_term(F.col("reference_share"), F.col("current_share"))).alias(
            "psi_score"
        ),
    )
    return psi_df.withColumns(
        {"feature": feature_name(features), "drift_severity": severity("psi_score")}
    )


def categorical_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the PSI of each feature in each period of ``current_df``, including new and absent categories.

    Absent categories are not materialised per period. Their contribution is the PSI if every baseline category were
    absent, minus the part of that total attributable to the categories still present.
    """
    baseline_counts, current_counts = _count_both(
        baseline_df, current_df, features, group_cols
    )
    expected_df = _with_shares(baseline_counts, (), "reference")
    reference_share = F.expr("nvl(reference_share, 0D)")
    psi_if_absent = F.sum(psi_term(reference_share, F.lit(0.0)))
    baseline_totals_df = expected_df.groupBy(FEATURE_NO).agg(
        F.count("*").alias("known"), psi_if_absent.alias("all_gone")
    )
    joined_df = _with_shares(current_counts, group_cols, "current").join(
        expected_df, [FEATURE_NO, "category"], "left"
    )
    current_totals_df = joined_df.groupBy(*group_cols, FEATURE_NO).agg(
        F.expr("count(reference_rows) AS seen"),
        F.expr("count_if(reference_rows IS NULL) AS new_categories"),
        F.expr("sum(current_rows) AS current_rows"),
        F.sum(psi_term(reference_share, F.col("current_share"))).alias("of_present"),
        psi_if_absent.alias("seen_gone"),
    )
    psi_df = (
        current_totals_df.join(baseline_totals_df, FEATURE_NO, "left")
        .withColumn("feature", feature_name(features))
        .selectExpr(
            *group_cols,
            "feature",
            "nvl(known, 0) + new_categories AS categories",
            "new_categories",
            "current_rows",
            "of_present + if(seen < known, all_gone - seen_gone, 0D) AS psi_score",
        )
    )
    return psi_df.withColumn("drift_severity", severity("psi_score"))


def _count_both(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
) -> list[Lookup]:
    return run_concurrently(
        baseline_df.sparkSession,
        lambda: Lookup.settled(
            count_categories(unpivot_categories(baseline_df, features))
        ),
        lambda: Lookup.settled(
            count_categories(
                unpivot_categories(current_df, features, group_cols), group_cols
            )
        ),
    )


def _with_shares(counts: Lookup, group_cols: Sequence[str], prefix: str) -> DataFrame:
    keys = [*group_cols, FEATURE_NO]
    totals_df = counts.frame.groupBy(*keys).agg(F.sum("count").alias("total"))
    return counts.with_totals(totals_df, keys).select(
        *keys,
        "category",
        F.col("count").alias(f"{prefix}_rows"),
        share("count", "total").alias(f"{prefix}_share"),
    )
