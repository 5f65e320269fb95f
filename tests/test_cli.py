"""End-to-end CLI tests, from CSV input to the drift report."""

import csv

import pytest

from accountwatch.cli import JOBS, STREAMS, main
from accountwatch.models.registry import Registry
from accountwatch.schema import ID, LABEL, PREDICTION_COLUMNS
from accountwatch.streaming.band_counts import read_band_counts
from tests.support import generate_accounts, run_sql, write_parquet, store_csv


def read_exported_rows(export_dir):
    return [
        row
        for part in export_dir.glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.mark.parametrize("command", JOBS | STREAMS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_train_evaluate_score_and_monitor_csv_files(spark, tmp_path):
    train_path = store_csv(tmp_path / "accounts.csv", generate_accounts(1000))
    drifted_accounts = [
        row | {"support_ticket_count": row["support_ticket_count"] + 5}
        for row in generate_accounts(400, seed=2)
    ]
    batch_path = store_csv(tmp_path / "batch.csv", drifted_accounts, without=(LABEL,))
    output_dir = tmp_path / "out"
    commands = [
        f"train --data {train_path} --candidates logistic_regression",
        f"evaluate --model {output_dir}/registry --data {output_dir}/splits/split=test",
        f"score --model {output_dir}/registry --source {batch_path} --batch-date 2025-01-06 --high-threshold 0.6 --csv",
        f"monitor --baseline {train_path} --current {batch_path} --predictions {output_dir}/score.csv --batch-date 2025-01-06 --csv",
    ]
    assert [
        main([*command.split(), "--output", str(output_dir)]) for command in commands
    ] == [0] * 4

    predictions = read_exported_rows(output_dir / "score.csv")
    assert (len(predictions), tuple(predictions[0])[:4]) == (400, PREDICTION_COLUMNS)
    report = read_exported_rows(output_dir / "monitor.csv")
    assert [row["feature"] for row in report if row["drift_severity"] == "high"] == [
        "support_ticket_count"
    ]
    (high_risk_share,) = (
        float(row["current_value"]) for row in report if row["category"] == "high"
    )
    assert (
        high_risk_share
        == sum(float(row["risk_probability"]) >= 0.6 for row in predictions) / 400
    )


def test_runs_predefined_query_by_name(spark, awkward_tables, tmp_path):
    args = [
        "query",
        "--tables",
        awkward_tables,
        "--output",
        str(tmp_path),
        "--csv",
        "--name",
    ]
    assert main([*args, "target_distribution"]) == 0
    assert [
        row["label_name"] for row in read_exported_rows(tmp_path / "query.csv")
    ] == ["Low risk", "High risk"]
    assert main([*args, "read_table"]) == 1


def test_rolls_back_csv_batch_without_batch_date(spark, awkward_tables, tmp_path):
    registry_dir = (
        Registry(spark, awkward_tables).copy_to(f"{tmp_path}/registry").folder
    )
    batch_path = store_csv(
        tmp_path / "batch.csv", generate_accounts(30) * 2, without=(ID, LABEL)
    )
    commands = [
        f"score --model {registry_dir} --source {batch_path}",
        f"rollback --registry {registry_dir} --batches {batch_path} --version 1 --since 2025-01-06",
    ]
    assert [
        main([*command.split(), "--csv", "--output", f"{tmp_path}/out"])
        for command in commands
    ] == [0, 0]
    before = read_exported_rows(tmp_path / "out/score.csv")
    after = read_exported_rows(tmp_path / "out/rollback.csv")
    assert {row[ID]: row["previous_category"] for row in after} == {
        row[ID]: row["risk_category"] for row in before
    }
    assert [row["model_version"] for row in after] == ["1"] * 60


def test_stream_processes_available_input_and_exits(spark, awkward_tables, tmp_path):
    write_parquet(
        tmp_path / "feed",
        "prediction_log",
        run_sql("FROM prediction_log", awkward_tables).to_pylist(),
    )
    assert (
        main(
            [
                "stream-bands",
                "--prediction-log",
                f"{tmp_path}/feed",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert not read_band_counts(spark, f"{tmp_path}/out").isEmpty()


def test_missing_input_prints_one_line_error_and_returns_exit_code_1(
    spark, tmp_path, capsys
):
    assert (
        main(
            ["explore", "--data", f"{tmp_path}/nowhere.csv", "--output", str(tmp_path)]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == f"accountwatch explore: Training data does not exist: {tmp_path}/nowhere.csv\n"
    )
