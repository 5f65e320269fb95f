"""Build scoring batches and training datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.jobs.inputs import read_batches
from accountwatch.operators.outcomes import build_labelled_examples
from accountwatch.operators.tickets import assemble_accounts
from accountwatch.operators.whatif import (
    SAMPLE_SIZE,
    SEED,
    STRESSED_SHARE,
    sample_accounts,
    apply_random_stress,
)
from accountwatch.schema import BATCH, ID, REQUIRED_INPUTS
from accountwatch.sources.readers import read_source
from accountwatch.sources.writers import replace_partitions, write_csv, write_table


def assemble_batch(
    spark: SparkSession, contracts: str, tickets: str, output: str, as_of: date
) -> DataFrame:
    """Build point-in-time account inputs from contracts and tickets as the ``as_of`` partition of ``batches``."""
    accounts = assemble_accounts(
        read_source(spark, contracts, "account_contracts", "Contract history"),
        read_source(spark, tickets, "support_tickets", "Ticket history"),
        as_of,
    )
    batches = replace_partitions(
        accounts.withColumn(BATCH, F.lit(as_of)), output, "batches", BATCH
    )
    return batches.where(F.col(BATCH) == as_of).drop(BATCH)


def draw_trial_batch(
    spark: SparkSession,
    data: str,
    output: str,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write a reproducible, unlabelled sample of accounts with new IDs to ``trial_batch`` as CSV."""
    accounts = read_source(
        spark, data, "account_snapshots", "Snapshot", (ID, *REQUIRED_INPUTS)
    )
    sample = sample_accounts(accounts, size, seed)
    write_csv(sample.drop("source_customer_id"), output, "trial_batch")
    return sample


def stress_batches(
    spark: SparkSession,
    source: str,
    output: str,
    share: float = STRESSED_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write ``stressed_batches`` with degraded support and usage metrics in some rows, to test drift alerts."""
    batches = read_batches(spark, source)
    key = "row_id" if "row_id" in batches.columns else f"{ID}, {BATCH}"
    return write_table(
        apply_random_stress(batches, key, share, seed), output, "stressed_batches"
    )


def build_retraining_set(
    spark: SparkSession, batches: str, outcomes: str, output: str, as_of: date
) -> DataFrame:
    """Label historical batch rows with the outcomes known at ``as_of`` and write them to ``training_rows``."""
    examples = build_labelled_examples(
        read_source(spark, batches, "scoring_batches", "Batch history"),
        read_source(spark, outcomes, "account_outcomes", "Outcome history"),
        as_of,
    )
    return write_table(examples, output, "training_rows")
