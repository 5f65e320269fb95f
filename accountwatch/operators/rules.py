"""Rule-based account scoring and labelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.numeric import round_fast, sigmoid
from accountwatch.functions.rules import rule_score
from accountwatch.operators.features import null_non_finite
from accountwatch.operators.quantiles import cutoff

# Spend above this percentile of the table counts as high.
HIGH_SPEND_PERCENT = 85

# Scores at or above this percentile are labelled high risk.
HIGH_RISK_PERCENT = 80


def add_rule_score(accounts: DataFrame) -> DataFrame:
    """Add ``rule_score``, rounded to six decimals and never null."""
    score = rule_score(high_spend=cutoff(accounts, "monthly_spend", HIGH_SPEND_PERCENT))
    scored = null_non_finite(accounts).withColumn("rule_score", score)
    return scored.withColumn("rule_score", round_fast("rule_score", 6))


def add_rule_label(scored: DataFrame, percentile: int = HIGH_RISK_PERCENT) -> DataFrame:
    """Label rows with ``rule_score`` at or above the percentile ``cutoff``; the probability is the sigmoid of the margin."""
    threshold = F.lit(cutoff(scored, "rule_score", percentile)).cast("double")
    score = F.col("rule_score")
    return scored.withColumns(
        {
            "cutoff": threshold,
            "rule_label": (score >= threshold).cast("int"),
            "rule_probability": sigmoid(score - threshold),
        }
    )
