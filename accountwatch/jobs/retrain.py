"""Retrain the model when drift is detected."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.stability import HIGH_PSI, severity
from accountwatch.jobs.inputs import MAX_BATCHES, batch_dates, read_history
from accountwatch.models.model import RiskModel
from accountwatch.models.preprocessing import Preprocessing
from accountwatch.models.registry import Registry
from accountwatch.models.selection import held_out_scores, with_metrics
from accountwatch.models.training import CANDIDATES, Candidate, fit_candidates
from accountwatch.operators.drift_report import feature_report
from accountwatch.operators.evaluation import MODEL, scorecard
from accountwatch.operators.lookup import collect_bounded
from accountwatch.operators.outcomes import build_training_set_as_of
from accountwatch.operators.splits import hash_split
from accountwatch.schema import BATCH
from accountwatch.session import run_concurrently
from accountwatch.sources.progress import ProgressTracker
from accountwatch.sources.records import records_to_dataframe
from accountwatch.sources.workspace import checkpoint, new_scratch_path
from accountwatch.sources.writers import write_table
from accountwatch.validation import check_training_data

# Number of batches compared with the baseline at once. An alert resets the baseline, so later ones are compared again.
_LOOKAHEAD = 13

_INCUMBENT = "production"
_LOG_TYPES = {
    BATCH: "date",
    "baseline_date": "date",
    "max_psi": "double",
    "worst_feature": "string",
    "retrained": "boolean",
    "training_rows": "bigint",
    "champion": "string",
    "champion_f1": "double",
    "incumbent_f1": "double",
    "promoted": "boolean",
    "production_version": "bigint",
}


@dataclass(frozen=True)
class _RetrainingResult:
    splits: DataFrame
    training_rows: int
    models: dict[str, RiskModel]


def retrain_on_drift(
    spark: SparkSession,
    data: str,
    batches: str,
    outcomes: str,
    model: str,
    output: str,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Replay the batches in order, retraining whenever one shows high drift, and log each batch's decision.

    The baseline starts as the snapshot and resets to each batch that triggers a drift alert. Retraining fits the
    candidates on the labels known at the start of the batch date. The champion is promoted, in a copy of the registry
    at ``model``, only if it outperforms the production model on the same validation set, both at tuned thresholds.
    Accounts are split by id, so training accounts from an earlier retraining never leak into the validation set.

    Alerts are processed sequentially and recorded, so a restart or a later run retrains only for new alerts.
    """
    snapshot, batch_history, outcome_history = read_history(
        spark, data, batches, outcomes
    )
    source_registry = Registry(spark, model)
    version = source_registry.versions()[-1]
    registry, log = run_concurrently(
        spark,
        lambda: source_registry.copy_to(f"{output}/registry"),
        lambda: _check_drift(snapshot, batch_history),
    )

    def handle_alert(batch_date: date, incumbent_version: int) -> dict[str, Any]:
        retraining = _retrain(
            build_training_set_as_of(
                snapshot, batch_history, outcome_history, batch_date
            ),
            candidates,
        )
        champion, decision = _select_champion(
            registry.model(incumbent_version), retraining
        )
        production_version = (
            registry.promote(champion, f"drift-{batch_date}")
            if decision["promoted"]
            else incumbent_version
        )
        return {**decision, "production_version": production_version}

    progress = ProgressTracker(spark, output)
    for entry in log:
        entry.update(promoted=False, production_version=version)
        if entry["retrained"]:
            progress_key = f"alarm of {entry[BATCH]} under version {version}"
            if not progress.recalled(progress_key):
                progress.record(
                    {progress_key: json.dumps(handle_alert(entry[BATCH], version))}
                )
            entry.update(json.loads(progress.recalled(progress_key)))
            version = entry["production_version"]
    decisions = records_to_dataframe(spark, log, _LOG_TYPES).withColumn(
        "drift_status", severity("max_psi")
    )
    return write_table(decisions, output, "decisions")


def _check_drift(snapshot: DataFrame, batches: DataFrame) -> list[dict[str, Any]]:
    """Return each batch's maximum PSI against the baseline as of its date, and whether it triggers an alert."""
    dates = batch_dates(batches)
    log: list[dict[str, Any]] = []
    baseline, baseline_date = snapshot, None
    while next_dates := dates[len(log) : len(log) + _LOOKAHEAD]:
        report = feature_report(
            baseline, batches.where(F.col(BATCH).between(next_dates[0], next_dates[-1]))
        )
        max_drift = report.groupBy(BATCH).agg(
            F.expr("max(psi_score) AS max_psi"),
            F.expr("max_by(feature, (psi_score, feature)) AS worst_feature"),
        )
        for entry in (
            collect_bounded(max_drift, MAX_BATCHES, "batches")
            .sort_by(BATCH)
            .to_pylist()
        ):
            has_high_drift = entry["max_psi"] >= HIGH_PSI
            log.append(
                {**entry, "baseline_date": baseline_date, "retrained": has_high_drift}
            )
            if has_high_drift:
                baseline = batches.where(F.col(BATCH) == entry[BATCH])
                baseline_date = entry[BATCH]
                break
    return log


def _retrain(
    labelled_accounts: DataFrame, candidates: Sequence[Candidate]
) -> _RetrainingResult:
    splits = write_table(
        hash_split(labelled_accounts),
        new_scratch_path(labelled_accounts.sparkSession, "retraining"),
        "splits",
        "split",
    )
    train = splits.where("split = 'train'")
    label_counts = check_training_data(train, "The train split")
    return _RetrainingResult(
        splits,
        label_counts.rows,
        fit_candidates(train, label_counts, Preprocessing.fit(train).terms, candidates),
    )


def _select_champion(
    production_model: RiskModel, retraining: _RetrainingResult
) -> tuple[RiskModel, dict[str, Any]]:
    """Return the best retrained model and the promotion decision. An exact tie keeps the production model."""
    models = {_INCUMBENT: production_model, **retraining.models}
    scorecard_rows = scorecard(
        checkpoint(held_out_scores(retraining.splits, models)), preference=list(models)
    ).collect()
    incumbent = next(row for row in scorecard_rows if row[MODEL] == _INCUMBENT)
    challenger = min(
        (row for row in scorecard_rows if row is not incumbent),
        key=lambda row: row.rank_no,
    )
    decision = {
        "training_rows": retraining.training_rows,
        "champion": challenger[MODEL],
        "champion_f1": challenger.validation_f1,
        "incumbent_f1": incumbent.validation_f1,
        "promoted": challenger.rank_no < incumbent.rank_no,
    }
    return with_metrics(models[challenger[MODEL]], challenger), decision
