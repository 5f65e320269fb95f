"""Command-line interface: ``accountwatch COMMAND --option value``. Options are generated from job parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accountwatch.jobs import (
    cross_validate,
    current_risk,
    cycle,
    dashboard,
    datasets,
    evaluate,
    explore,
    ingest,
    monitor,
    prepare,
    promote,
    refit,
    retrain,
    review,
    rollback,
    score,
    train,
)
from accountwatch.models.training import CANDIDATES, Candidate
from accountwatch.plans.catalog import QUERIES
from accountwatch.schema import TABLES
from accountwatch.session import build_session, configure_shuffle_partitions
from accountwatch.sources import files
from accountwatch.sources.writers import write_csv, write_table
from accountwatch.streaming import (
    alerts,
    band_counts,
    confusion,
    drift,
    scoring,
    tickets,
)
from accountwatch.streaming.feeds import read_file_stream


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a predefined query on a directory of tables and write the result to a table named after the query.

    Queries that run a job also write that job's tables and models to ``output``.
    """
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}; 'accountwatch query --help' lists them"
        )
    query_kwargs = (
        {"output": output}
        if "output" in inspect.signature(QUERIES[name]).parameters
        else {}
    )
    return write_table(QUERIES[name](spark, tables, **query_kwargs), output, name)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest": ingest.ingest_snapshot,
    "assemble": datasets.assemble_batch,
    "sample": datasets.draw_trial_batch,
    "stress": datasets.stress_batches,
    "explore": explore.explore_snapshot,
    "split": prepare.split_snapshot,
    "prepare": prepare.prepare_features,
    "fit": train.train_candidate,
    "train": train.train_and_promote,
    "cross-validate": cross_validate.cross_validate,
    "promote": promote.promote_champion,
    "rollback": rollback.roll_back_model,
    "evaluate": evaluate.evaluate_holdout,
    "importance": evaluate.rank_inputs,
    "score": score.score_batches,
    "score-uploads": score.score_uploads,
    "review-uploads": review.review_uploads,
    "monitor": monitor.monitor_drift,
    "dashboard": dashboard.refresh_dashboard,
    "cycle": cycle.run_cycle,
    "current-risk": current_risk.update_current_risk,
    "retraining-set": datasets.build_retraining_set,
    "refit": refit.refit_on_schedule,
    "retrain": retrain.retrain_on_drift,
    "query": run_query,
}

STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "stream-scores": scoring.start_scoring,
    "stream-bands": band_counts.start_band_counts,
    "stream-drift": drift.start_drift,
    "stream-alerts": alerts.start_alerts,
    "stream-confusion": confusion.start_confusion,
    "stream-tickets": tickets.start_ticket_measures,
}

_CANDIDATES = {candidate.name: candidate for candidate in CANDIDATES}
_PREVIEW_ROWS = 10


def _parse_candidate(name: str) -> Candidate:
    if name not in _CANDIDATES:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(_CANDIDATES)}"
        )
    return _CANDIDATES[name]


def _parse_candidates(names: str) -> list[Candidate]:
    return [_parse_candidate(name) for name in names.split(",")]


# Help text for the parameters that specify input paths.
_INPUT_HELP = {
    "source": "the rows to work on, as Parquet or CSV",
    "data": "labelled accounts, as Parquet or CSV",
    "baseline": "the labelled accounts that drift is measured against",
    "current": "the batches to compare with the baseline",
    "batches": "the weekly batches",
    "predictions": "the output of a scoring job, or a prediction log",
    "outcomes": "the labels that became known later",
    "contracts": "the contract history",
    "tickets": "the versions of help-desk tickets",
    "scores": "the candidates' probabilities for held-out accounts",
    "loads": "a glob pattern that matches one file or folder per load of predictions",
    "tables": "a folder that holds <table>.parquet for each table",
    **{table: f"the folder in which Parquet files of {table} land" for table in TABLES},
}

# Argument parser and help text for each job parameter.
_OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    **{name: (str, help_text) for name, help_text in _INPUT_HELP.items()},
    "name": (str, "one of the queries below"),
    "model": (str, "a registry, or the folder of a saved model"),
    "registry": (str, "the registry whose production model is to change"),
    "saved_models": (str, "the folder 'candidates' of the training run"),
    "version": (int, "the model version to put back into production"),
    "since": (date.fromisoformat, "the first batch date to score again"),
    "drift_report": (str, "the table 'drift_report' of a monitoring job"),
    "folds": (int, "into how many parts the accounts are dealt"),
    "repeats": (int, "how often each input is shuffled"),
    "output": (str, "the folder for the job's tables"),
    "experiment": (str, "the name under which the run is logged"),
    "run_id": (str, "repeating a run under the same id promotes no second model"),
    "candidate": (_parse_candidate, f"one of {', '.join(_CANDIDATES)}"),
    "candidates": (_parse_candidates, f"some of {','.join(_CANDIDATES)}"),
    "threshold": (float, "the decision threshold, instead of the model's own"),
    "medium_threshold": (float, "the probability at which the medium band begins"),
    "high_threshold": (float, "the probability at which the high band begins"),
    "batch_date": (
        date.fromisoformat,
        "the date of rows that carry none; today unless given",
    ),
    "as_of": (date.fromisoformat, "use only what was known when this day began"),
    "batches_per_commit": (
        int,
        "how many batches are written before progress is recorded",
    ),
    "every_days": (int, "the days between refits"),
    "size": (int, "how many accounts to draw"),
    "share": (float, "the share of rows to stress"),
    "seed": (int, "the seed of the random choices"),
    "interval": (
        str,
        "keep running at this pace, such as '5 minutes', instead of stopping once the feed is used up",
    ),
    **{
        table: (str, f"the folder in which Parquet files of {table} land")
        for table in TABLES
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and stream, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="accountwatch", description="Churn and escalation risk on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job).replace("``", "'")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_help() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(command, parameter)
        if name in JOBS:
            command.add_argument(
                "--csv",
                action="store_true",
                help=f"also write the result as OUTPUT/{name}.csv",
            )
        else:
            command.add_argument(
                "--files-per-increment",
                type=int,
                help="take at most so many files at a time",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On missing or invalid input, print a one-line error and return exit code 1."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    configure_shuffle_partitions(
        spark,
        sum(
            files.get_total_bytes(spark, path)
            for name, path in options.items()
            if name in _INPUT_HELP
        ),
    )
    try:
        (_run_job if command in JOBS else _run_stream)(spark, command, **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"accountwatch {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _format_query_help() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    parse, help_text = _OPTIONS[parameter.name]
    if isinstance(parameter.default, str | int | float):
        help_text += f" (default: {parameter.default})"
    required = parameter.default is parameter.empty
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(
        flag, type=parse, required=required, default=argparse.SUPPRESS, help=help_text
    )


def _run_job(spark: SparkSession, command: str, csv: bool, **options: Any) -> None:
    result = JOBS[command](spark, **options)
    if csv:
        write_csv(result, options["output"], f"{command}.csv")
    result.show(_PREVIEW_ROWS)


def _run_stream(
    spark: SparkSession, command: str, files_per_increment: int | None, **options: Any
) -> None:
    input_streams = {
        name: read_file_stream(spark, options[name], name, files_per_increment)
        for name in options
        if name in TABLES
    }
    STREAMS[command](**(options | input_streams)).awaitTermination()
