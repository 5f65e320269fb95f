"""Promote the champion model of a training run."""

from pyspark.sql import DataFrame, SparkSession

from accountwatch.models.model import EXTERNAL, RiskModel
from accountwatch.models.registry import Registry
from accountwatch.models.selection import get_champion_row, with_metrics
from accountwatch.operators.evaluation import MODEL, MODEL_AND_SPLIT, scorecard
from accountwatch.schema import LABEL, PROBABILITY
from accountwatch.sources import files
from accountwatch.sources.readers import read_source
from accountwatch.sources.writers import write_csv

CHAMPION_METRICS = "champion_metrics.json"


def promote_champion(
    spark: SparkSession,
    scores: str,
    registry: str,
    output: str,
    run_id: str,
    saved_models: str | None = None,
) -> DataFrame:
    """Select the champion from a run's holdout scores and register it as the production model.

    If ``saved_models`` is given (one directory per model name), the champion's model is stored and used for scoring.
    Otherwise only its name and metrics are registered, as an externally served model, and scoring here fails until a
    rollback. The champion need not outperform the model it replaces. Retrying a ``run_id`` adds no duplicate version.
    """
    holdout_scores = read_source(
        spark,
        scores,
        "holdout_scores",
        "Held-out scores",
        (*MODEL_AND_SPLIT, PROBABILITY, LABEL),
    )
    scorecard_df = scorecard(holdout_scores)
    champion_row = get_champion_row(scorecard_df)
    name = champion_row[MODEL]
    fitted_model = (
        Registry(spark, f"{saved_models}/{name}").production()
        if saved_models
        else RiskModel(name, EXTERNAL)
    )
    champion = with_metrics(fitted_model, champion_row)
    write_selection(
        scorecard_df,
        champion,
        output,
        validation_rows=champion_row.validation_rows,
        test_rows=champion_row.test_rows,
    )

    model_registry = Registry(spark, registry)
    model_registry.promote(champion, run_id)
    return model_registry.stages()


def write_selection(
    scorecard_df: DataFrame, champion: RiskModel, output: str, **row_counts: int
) -> None:
    """Write the scorecard as CSV and the champion's test metrics as JSON."""
    write_csv(scorecard_df, output, "scorecard")
    metrics = {"best_model": champion.name, **champion.test_metrics, **row_counts}
    files.write_json(scorecard_df.sparkSession, f"{output}/{CHAMPION_METRICS}", metrics)
