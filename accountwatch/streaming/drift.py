"""Streaming feature drift metrics, updated while scoring batches are still arriving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accountwatch.functions.stability import severity
from accountwatch.jobs.inputs import read_training_data
from accountwatch.operators.category_drift import (
    category_psi,
    compare_counts,
    unpivot_categories,
)
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.numeric_drift import Bins, quantile_bins
from accountwatch.operators.reshape import FEATURE_NO
from accountwatch.schema import (
    BATCH,
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    REQUIRED_INPUTS,
)
from accountwatch.sources.versioned import VersionedTable
from accountwatch.sources.workspace import checkpoint
from accountwatch.streaming.feeds import start_foreach_batch
from accountwatch.validation import require_columns


def start_drift(
    scoring_batches: DataFrame, baseline: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each feature's weekly population stability index (PSI) against the labelled accounts at ``baseline``.

    The state holds one count per week, feature and bin or category. It depends on the baseline's bins, so changing
    the baseline requires a new ``output``.
    """
    spark = scoring_batches.sparkSession
    require_columns(scoring_batches.columns, (BATCH, *REQUIRED_INPUTS), "Scoring feed")
    baseline_df, _ = read_training_data(spark, baseline, "Drift baseline")
    bins = quantile_bins(baseline_df, NUMERIC_INPUTS)
    baseline_counts = Lookup.settled(_count_bins_and_categories(baseline_df, bins, []))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        proportions = compare_counts(
            baseline_counts, Lookup.settled(checkpoint(batch_df)), [BATCH]
        )
        psi_df = category_psi(proportions, REQUIRED_INPUTS, [BATCH]).selectExpr(
            BATCH,
            "feature",
            "current_rows",
            "if(reference_rows > 0 AND current_rows > 0, psi_score, 0D) AS psi_score",
        )
        _open_table(spark, output).replace(
            batch_id, psi_df.withColumn("drift_severity", severity("psi_score"))
        )

    return start_foreach_batch(
        _count_bins_and_categories(scoring_batches, bins, [BATCH]),
        write_batch,
        output,
        interval,
        mode="complete",
    )


def read_drift(spark: SparkSession, output: str) -> DataFrame:
    """Read the PSI scores as of the latest micro-batch."""
    return _open_table(spark, output).read()


def _count_bins_and_categories(
    df: DataFrame, bins: Bins, group_cols: list[str]
) -> DataFrame:
    """Count all features in one aggregation by treating bins as categories. Missing numeric values are not counted."""
    numeric_df = bins.assign(df, group_cols).selectExpr(
        *group_cols,
        FEATURE_NO,
        "string(nvl(bin, 0)) AS category",
        "bin IS NOT NULL AS counted",
    )
    categorical_df = unpivot_categories(df, CATEGORICAL_INPUTS, group_cols).selectExpr(
        *group_cols,
        f"{FEATURE_NO} + {len(NUMERIC_INPUTS)} AS {FEATURE_NO}",
        "category",
        "true AS counted",
    )
    grouped = numeric_df.unionByName(categorical_df).groupBy(
        *group_cols, FEATURE_NO, "category"
    )
    return grouped.agg(F.expr("count_if(counted) AS count"))


def _open_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/drift", [BATCH, "feature"])
