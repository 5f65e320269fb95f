"""Model selection: score fitted models on held-out accounts and select the champion from the scorecard."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from accountwatch.models.model import RiskModel
from accountwatch.models.scoring import score_with_models
from accountwatch.operators.evaluation import HELD_OUT, MODEL
from accountwatch.schema import ID, LABEL, PROBABILITY, STORED_METRICS
from accountwatch.validation import InvalidDataError


def held_out_scores(
    accounts_df: DataFrame, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Score the validation and test accounts with each model."""
    scored_df = score_with_models(
        accounts_df.where(F.col("split").isin(*HELD_OUT)), models, MODEL
    )
    return scored_df.select(MODEL, "split", ID, PROBABILITY, LABEL)


def get_champion_row(scorecard_df: DataFrame) -> Row:
    """Return the top-ranked row of a scorecard."""
    champion_row = scorecard_df.where("rank_no = 1").first()
    if champion_row is None:
        raise InvalidDataError("There are no held-out scores to choose a champion from")
    return champion_row


def with_metrics(model: RiskModel, scorecard_row: Row) -> RiskModel:
    """Return a copy of the model with the validation and test metrics from its scorecard row."""
    validation, test = (
        {name: scorecard_row[f"{split}_{name}"] for name in STORED_METRICS}
        for split in HELD_OUT
    )
    return replace(model, validation_metrics=validation, test_metrics=test)
