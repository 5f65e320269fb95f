"""Tests for the ingestion, scoring, evaluation and monitoring jobs: outputs, error handling and restarts."""

import json
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from accountwatch.jobs import current_risk, inputs, score
from accountwatch.jobs.dashboard import refresh_dashboard
from accountwatch.jobs.datasets import assemble_batch
from accountwatch.jobs.evaluate import evaluate_holdout
from accountwatch.jobs.explore import explore_snapshot
from accountwatch.jobs.ingest import ingest_snapshot
from accountwatch.jobs.monitor import monitor_drift
from accountwatch.jobs.promote import promote_champion
from accountwatch.jobs.review import review_uploads
from accountwatch.jobs.rollback import roll_back_model
from accountwatch.models.registry import Registry
from accountwatch.models.scoring import score_accounts
from accountwatch.plans import drift_sql, exploration_sql, portfolio_sql
from accountwatch.plans.scoring_sql import DASHBOARD_OVERVIEW, WEEKLY_PREDICTIONS
from accountwatch.schema import BAND, BATCH, ID, LABEL, PREDICTION_COLUMNS, PROBABILITY
from accountwatch.sources.readers import read_table, table_path
from accountwatch.validation import InvalidDataError
from tests.awkward import WEEKS
from tests.support import (
    assert_matches_sql,
    generate_accounts,
    collect_records,
    run_sql,
    stop,
    write_parquet,
    store_csv,
)


@pytest.fixture
def table(awkward_tables):
    return lambda name: table_path(awkward_tables, name)


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


def test_invalid_input_leaves_ingested_table_unchanged(spark, tmp_path):
    accounts = generate_accounts(30)
    for _ in range(2):
        ingested_df = ingest_snapshot(
            spark, store_csv(tmp_path / "good.csv", accounts), str(tmp_path)
        )
    for invalid_field in ({LABEL: 3}, {"monthly_spend": "lots"}):
        with pytest.raises(
            (InvalidDataError, PySparkException, Py4JError),
            match=next(iter(invalid_field)),
        ):
            ingest_snapshot(
                spark,
                store_csv(
                    tmp_path / "bad.csv", [*accounts, accounts[0] | invalid_field]
                ),
                str(tmp_path),
            )
    assert collect_records(ingested_df, ID) == accounts


def test_csv_scoring_generates_ids_drops_label_and_keeps_extra_columns(
    spark, awkward_tables, tmp_path
):
    accounts = [account | {"owner.name": "Sam"} for account in generate_accounts(3)]
    source = store_csv(tmp_path / "batch.csv", accounts, without=(ID,))
    scored_df = score.score_batches(
        spark, source, str(tmp_path), awkward_tables, batch_date=WEEKS[0]
    )
    assert tuple(scored_df.columns[:4]) == PREDICTION_COLUMNS
    assert LABEL not in scored_df.columns
    actual = [
        (row[ID], row[BATCH], row["owner.name"])
        for row in collect_records(scored_df, ID)
    ]
    assert actual == [
        (f"UPLOAD-00000{number}", WEEKS[0], "Sam") for number in (1, 2, 3)
    ]


def test_interrupted_scoring_resumes_from_uncommitted_batches(
    spark, awkward_tables, table, tmp_path, monkeypatch
):
    def run():
        return score.score_batches(
            spark,
            table("scoring_batches"),
            str(tmp_path),
            awkward_tables,
            batches_per_commit=2,
        )

    write_side_effects = iter([score.replace_partitions, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            score, "replace_partitions", lambda *args: next(write_side_effects)(*args)
        )
        run()
    files_before_restart = list_parquet_files(tmp_path)
    assert_matches_sql(run(), WEEKLY_PREDICTIONS, awkward_tables)
    assert set() < files_before_restart < list_parquet_files(tmp_path)


def test_rescoring_overwrites_only_the_affected_week(
    spark, awkward_tables, table, tmp_path
):
    output = f"{tmp_path}/out"
    initial_rows = collect_records(
        score.score_batches(spark, table("scoring_batches"), output, awkward_tables)
    )
    batch_sizes = Counter(row[BATCH] for row in initial_rows)
    for count in (5, 7):
        corrected_path = write_parquet(
            tmp_path,
            "scoring_batches",
            [row | {BATCH: WEEKS[1]} for row in generate_accounts(count)],
        )
        rescored_rows = collect_records(
            score.score_batches(spark, corrected_path, output, awkward_tables)
        )
        assert Counter(row[BATCH] for row in rescored_rows) == {
            **batch_sizes,
            WEEKS[1]: count,
        }
    rebanded_rows = collect_records(
        score.score_batches(spark, corrected_path, output, awkward_tables, 0.0, 1.0)
    )
    assert {row[BAND] for row in rebanded_rows if row[BATCH] == WEEKS[1]} == {"medium"}


def test_next_day_rerun_does_not_duplicate_undated_batch(
    spark, awkward_tables, tmp_path, monkeypatch
):
    source = store_csv(tmp_path / "batch.csv", generate_accounts(20))
    for day in WEEKS[:2]:
        for module in (inputs, score):
            monkeypatch.setattr(module, "today", day.replace)
        scored_rows = collect_records(
            score.score_batches(spark, source, f"{tmp_path}/out", awkward_tables)
        )
        assert Counter(row[BATCH] for row in scored_rows) == {WEEKS[0]: 20}


def test_scoring_handles_multiline_fields_and_mixed_fractional_and_integer_counts(
    spark, awkward_tables, tmp_path
):
    (account,) = generate_accounts(1)
    fractional_path = store_csv(
        tmp_path / "a.csv",
        [account | {"account_age_months": 12.5, "region": "a\nb"}],
        (ID,),
    )
    score.score_batches(
        spark, fractional_path, f"{tmp_path}/out", awkward_tables, batch_date=WEEKS[0]
    )
    integer_path = write_parquet(
        tmp_path,
        "scoring_batches",
        [account | {"account_age_months": 12, BATCH: WEEKS[1]}],
    )
    scored_rows = collect_records(
        score.score_batches(spark, integer_path, f"{tmp_path}/out", awkward_tables),
        BATCH,
    )
    assert [(row[ID], row["account_age_months"]) for row in scored_rows] == [
        ("UPLOAD-000001", 12.5),
        (account[ID], 12),
    ]


def test_rollback_rescores_later_weeks_idempotently(
    spark, awkward_tables, table, tmp_path, monkeypatch
):
    registry = Registry(spark, awkward_tables).copy_to(f"{tmp_path}/registry")
    initial_rows = collect_records(
        score.score_batches(
            spark, table("scoring_batches"), str(tmp_path), registry.folder
        ),
        "row_id",
    )

    def run():
        rescored_df = roll_back_model(
            spark, registry.folder, table("scoring_batches"), str(tmp_path), 3, WEEKS[2]
        )
        return collect_records(
            rescored_df.select(
                "row_id", "model_version", PROBABILITY, "previous_category"
            ),
            "row_id",
        )

    replace_partitions = score.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            score, "replace_partitions", lambda *args: stop(replace_partitions(*args))
        )
        run()
    rescored_rows = run()
    assert run() == rescored_rows
    assert registry.versions() == [7, 1, 2, 3]
    assert json.loads((tmp_path / "registry/archive/version-2.json").read_text())[
        "archived_at"
    ].endswith("+00:00")

    forest_scores_df = score_accounts(
        read_table(spark, awkward_tables, "scoring_batches"), registry.model(3)
    )
    for row, old, new in zip(
        rescored_rows,
        initial_rows,
        collect_records(forest_scores_df, "row_id"),
        strict=True,
    ):
        expected = (
            (3, new[PROBABILITY], old[BAND])
            if old[BATCH] >= WEEKS[2]
            else (2, old[PROBABILITY], None)
        )
        assert tuple(row.values())[1:] == expected


@pytest.mark.parametrize("job", [score.score_batches, refresh_dashboard])
def test_invalid_scoring_input_raises_clear_error_and_writes_nothing(
    spark, awkward_tables, table, tmp_path, job
):
    valid_kwargs = {
        "source": table("scoring_batches"),
        "model": awkward_tables,
        "output": f"{tmp_path}/out",
    }
    if job is refresh_dashboard:
        valid_kwargs["baseline"] = table("account_snapshots")
    missing_columns_path = store_csv(
        tmp_path / "narrow.csv",
        generate_accounts(1),
        without=("region", "monthly_spend"),
    )
    invalid_cases = [
        ({"medium_threshold": 0.9}, "medium is 0.9 and high is 0.65"),
        ({"model": f"{tmp_path}/nowhere"}, "no production model"),
        ({"source": f"{tmp_path}/nowhere"}, "Scoring data does not exist"),
        (
            {"source": write_parquet(tmp_path, "scoring_batches", [])},
            "Scoring data is empty",
        ),
        ({"source": missing_columns_path}, "columns: monthly_spend, region"),
    ]
    for overrides, message in invalid_cases:
        with pytest.raises((ValueError, FileNotFoundError), match=message):
            job(spark, **(valid_kwargs | overrides))
    assert not (tmp_path / "out").exists()


def test_uploaded_files_are_scored_rejected_or_quarantined(
    spark, awkward_tables, tmp_path
):
    uploads = tmp_path / "uploads"
    uploads.mkdir()
    accounts = generate_accounts(3)
    store_csv(uploads / "week 1.csv", accounts)
    store_csv(
        uploads / "reversed.csv",
        [dict(reversed(account.items())) for account in accounts],
    )
    store_csv(
        uploads / "nameless.csv",
        [accounts[0] | {"monthly_spend": "1,200"}, accounts[1]],
        without=(ID,),
    )
    store_csv(uploads / "narrow.csv", accounts, without=("region", "monthly_spend"))
    (uploads / "blank.csv").touch()

    rows = collect_records(
        score.score_uploads(spark, str(uploads), str(tmp_path), awkward_tables),
        "upload_id",
        "line_no",
    )
    assert [row["upload_id"] for row in rows] == ["nameless.csv"] + [
        "reversed.csv"
    ] * 3 + ["week 1.csv"] * 3
    assert rows[0][ID] == "UPLOAD-000002"
    assert rows[0][PROBABILITY] == rows[2][PROBABILITY] == rows[5][PROBABILITY]

    empty_file, missing_columns_file = collect_records(
        spark.read.parquet(f"{tmp_path}/rejected_files"), "upload_id"
    )
    assert (empty_file["verdict"], missing_columns_file["missing_columns"]) == (
        "empty",
        "monthly_spend, region",
    )
    (quarantined,) = collect_records(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert (
        quarantined["upload_id"],
        quarantined["line_no"],
        quarantined["reason"],
    ) == ("nameless.csv", 2, "bad_number")
    assert '"1,200"' in quarantined["line"]


def test_review_shows_drift_only_when_report_is_provided(
    spark, awkward_tables, tmp_path
):
    upload = store_csv(
        tmp_path / "upload.csv",
        [account | {"owner": " Sam "} for account in generate_accounts(40)],
    )
    report_df = spark.sql(
        "FROM VALUES (0.3D, 'high'), (0.3D, 'high'), (null, 'low') AS t(psi_score, drift_severity)"
    )
    report_df.write.parquet(f"{tmp_path}/report")
    for drift_report, expected_drift in (
        (None, (None, None)),
        (f"{tmp_path}/report", (0.3, 2)),
    ):
        top_risks = collect_records(
            review_uploads(
                spark,
                upload,
                f"{tmp_path}/out",
                awkward_tables,
                drift_report=drift_report,
            )
        )
        (overview,) = collect_records(
            spark.read.parquet(f"{tmp_path}/out/model_overview")
        )
        assert (overview["max_psi"], overview["high_drift_flags"], overview["f1"]) == (
            *expected_drift,
            0.5,
        )
    assert [(row["extra_names"], row["extra_values"]) for row in top_risks] == [
        (["owner"], [" Sam "])
    ] * 25
    assert (
        spark.read.parquet(f"{tmp_path}/out/upload_predictions")
        .where("monthly_spend > 0")
        .count()
        == 40
    )
    for panel in ("band_counts", "action_summary"):
        assert (
            sum(
                row["predictions"]
                for row in collect_records(
                    spark.read.parquet(f"{tmp_path}/out/{panel}")
                )
            )
            == 40
        )


def test_rejected_reupload_removes_previous_predictions(
    spark, awkward_tables, tmp_path
):
    for dropped_columns, expected_count in (((), 3), (("region",), 0)):
        upload = store_csv(
            tmp_path / "upload.csv", generate_accounts(3), dropped_columns
        )
        assert (
            score.score_uploads(
                spark, upload, f"{tmp_path}/out", awkward_tables
            ).count()
            == expected_count
        )


def test_assembled_batches_can_be_scored(spark, awkward_tables, table, tmp_path):
    days = [date(2025, 3, 10), date(2025, 3, 31)]
    sources = table("account_contracts"), table("support_tickets")
    batch_sizes = {
        day: assemble_batch(spark, *sources, str(tmp_path), day).count() for day in days
    }
    scored_rows = collect_records(
        score.score_batches(spark, f"{tmp_path}/batches", str(tmp_path), awkward_tables)
    )
    assert Counter(row[BATCH] for row in scored_rows) == batch_sizes


def test_dashboard_panels_match_reference_sql(spark, awkward_tables, table, tmp_path):
    refresh_dashboard(
        spark,
        table("scoring_batches"),
        awkward_tables,
        str(tmp_path),
        table("account_snapshots"),
    )
    top_risks_sql = f"""SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY risk_probability DESC, row_id) AS rank_no
              FROM ({WEEKLY_PREDICTIONS}) QUALIFY rank_no <= 25"""
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top_risks").drop("received_at"),
        top_risks_sql,
        awkward_tables,
    )
    counts_sql = f"SELECT batch_date, risk_category, count(*) AS predictions FROM ({WEEKLY_PREDICTIONS}) GROUP BY ALL"
    for panel in ("band_counts", "action_summary"):
        panel_df = spark.read.parquet(f"{tmp_path}/{panel}").where("predictions > 0")
        assert_matches_sql(
            panel_df.select(BATCH, BAND, "predictions"), counts_sql, awkward_tables
        )


def test_dashboard_accepts_csv_with_duplicate_ids_without_baseline(
    spark, awkward_tables, tmp_path
):
    accounts = [
        account | {ID: ["ACC-1", None, account[ID]][n % 3]}
        for n, account in enumerate(generate_accounts(300))
    ]
    source = store_csv(tmp_path / "batch.csv", accounts)
    (overview,) = collect_records(
        refresh_dashboard(spark, source, awkward_tables, str(tmp_path))
    )
    assert (overview["accounts_scored"], overview["max_psi"]) == (300, None)
    scored_rows = collect_records(
        score.score_batches(spark, source, str(tmp_path), awkward_tables), PROBABILITY
    )
    top_risks = collect_records(spark.read.parquet(f"{tmp_path}/top_risks"), "rank_no")
    assert [row[PROBABILITY] for row in top_risks] == [
        row[PROBABILITY] for row in scored_rows[:-26:-1]
    ]


def test_evaluation_uses_given_threshold(spark, awkward_tables, table, tmp_path):
    (row,) = collect_records(
        evaluate_holdout(
            spark, awkward_tables, table("account_snapshots"), str(tmp_path), 0.0
        )
    )
    assert (row["threshold"], row["recall"], row["tn"]) == (0.0, 1.0, 0)
    assert json.loads((tmp_path / "holdout_metrics.json").read_text()) == row
    cells = collect_records(
        spark.read.parquet(f"{tmp_path}/confusion_matrix"), "actual", "predicted"
    )
    assert [cell["accounts"] for cell in cells] == [0, row["fp"], 0, row["tp"]]
    last_point = collect_records(
        spark.read.parquet(f"{tmp_path}/roc_curve"), "point_no"
    )[-1]
    assert (last_point["fpr"], last_point["tpr"]) == (1.0, 1.0)


def test_evaluation_rejects_out_of_range_threshold(
    spark, awkward_tables, table, tmp_path
):
    with pytest.raises(ValueError, match="between 0 and 1, but is 65"):
        evaluate_holdout(
            spark, awkward_tables, table("account_snapshots"), str(tmp_path), 65
        )


def test_exploration_writes_data_for_every_chart(
    spark, awkward_tables, table, tmp_path
):
    explore_snapshot(spark, table("account_snapshots"), str(tmp_path))
    for name in (
        "target_distribution",
        "numeric_histograms",
        "risk_rate_by_segment",
        "correlation_matrix",
    ):
        chart_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert_matches_sql(
            chart_df, getattr(exploration_sql, name.upper()), awkward_tables
        )
    assert spark.read.csv(f"{tmp_path}/risk_indicators", header=True).count() == 14


def test_external_champion_is_registered_once_and_blocks_scoring_until_rollback(
    spark, awkward_tables, table, tmp_path
):
    registry = Registry(spark, awkward_tables).copy_to(f"{tmp_path}/registry")
    for _ in range(2):
        stages_df = promote_champion(
            spark, table("holdout_scores"), registry.folder, str(tmp_path), "run 1"
        )
    (entry,) = collect_records(stages_df.where("stage = 'production'"))
    assert entry["model_version"] == 8
    assert (
        json.loads((tmp_path / "champion_metrics.json").read_text())["best_model"]
        == entry["model_name"]
    )
    with pytest.raises(ValueError, match="cannot be applied here"):
        score.score_batches(
            spark, table("scoring_batches"), str(tmp_path), registry.folder
        )

    registry.roll_back(2)
    assert not score.score_batches(
        spark, table("scoring_batches"), str(tmp_path), registry.folder
    ).isEmpty()
    for version, message in ((8, "no stored model"), (99, "no model version 99")):
        with pytest.raises((ValueError, FileNotFoundError), match=message):
            roll_back_model(
                spark,
                registry.folder,
                table("scoring_batches"),
                str(tmp_path),
                version,
                WEEKS[0],
            )
    assert registry.versions() == [3, 7, 1, 8, 2]
    assert not (tmp_path / "rollbacks").exists()


def test_monitoring_rerun_overwrites_report_and_summary_tables(
    spark, awkward_tables, table, tmp_path
):
    sources = (
        table("account_snapshots"),
        table("scoring_batches"),
        table("prediction_log"),
    )
    monitor_drift(
        spark,
        write_parquet(tmp_path, "account_snapshots", generate_accounts(50)),
        *sources[1:],
        str(tmp_path),
    )
    assert_matches_sql(
        monitor_drift(spark, *sources, str(tmp_path)),
        drift_sql.DRIFT_REPORT,
        awkward_tables,
    )
    sql_by_table = {
        "monitoring_summary": drift_sql.DRIFT_SUMMARY,
        "prediction_histogram": portfolio_sql.PREDICTION_HISTOGRAM,
        "band_counts": portfolio_sql.RISK_CATEGORY_COUNTS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), sql, awkward_tables
        )


def test_monitoring_rerun_with_fewer_weeks_removes_stale_weeks(spark, table, tmp_path):
    baseline = table("account_snapshots")
    log = table("prediction_log")
    output = f"{tmp_path}/out"
    monitor_drift(spark, baseline, table("scoring_batches"), log, output)
    one_week_path = write_parquet(
        tmp_path,
        "scoring_batches",
        [row | {BATCH: WEEKS[1]} for row in generate_accounts(30)],
    )
    report_df = monitor_drift(spark, baseline, one_week_path, log, output)
    for output_df in (report_df, spark.read.parquet(f"{output}/monitoring_summary")):
        assert {row[BATCH] for row in collect_records(output_df)} == {WEEKS[1]}


def test_dashboard_uses_stored_drift_report_for_covered_weeks(
    spark, awkward_tables, table, tmp_path
):
    report_path = f"{tmp_path}/report"
    batches_path = table("scoring_batches")
    output = f"{tmp_path}/out"
    report_df = spark.createDataFrame(run_sql(drift_sql.DRIFT_REPORT, awkward_tables))
    report_df.where(report_df[BATCH] != WEEKS[0]).write.partitionBy(BATCH).parquet(
        report_path
    )
    null_drift_exprs = (
        f"if({BATCH} = '{WEEKS[0]}', null, {name}) AS {name}"
        for name in ("max_psi", "high_drift_flags")
    )
    expected_sql = (
        f"SELECT * REPLACE ({', '.join(null_drift_exprs)}) FROM ({DASHBOARD_OVERVIEW})"
    )
    overview_df = refresh_dashboard(
        spark, batches_path, awkward_tables, output, drift_report=report_path
    )
    assert_matches_sql(overview_df, expected_sql, awkward_tables)
    with pytest.raises(ValueError, match="not from both"):
        refresh_dashboard(
            spark,
            batches_path,
            awkward_tables,
            output,
            table("account_snapshots"),
            drift_report=report_path,
        )


def test_monitoring_rejects_predictions_with_missing_columns(spark, table, tmp_path):
    predictions_path = store_csv(
        tmp_path / "predictions.csv", [{ID: "a", PROBABILITY: 0.5}]
    )
    with pytest.raises(
        InvalidDataError,
        match="Prediction data lacks .*: risk_category, recommended_action",
    ):
        monitor_drift(
            spark,
            table("account_snapshots"),
            table("scoring_batches"),
            predictions_path,
            str(tmp_path),
        )


def test_current_risk_resumes_and_handles_out_of_order_and_duplicate_loads(
    spark, awkward_tables, tmp_path, monkeypatch
):
    log = run_sql(
        "FROM prediction_log ORDER BY scored_at DESC", awkward_tables
    ).to_pylist()
    for index, load in enumerate([log[:150], log[400:], log[100:400], log[400:]]):
        write_parquet(tmp_path / "loads", "prediction_log", load, f"load-{index}")

    def run():
        return current_risk.update_current_risk(
            spark, f"{tmp_path}/loads/*", str(tmp_path)
        )

    merge_side_effects = iter(
        [current_risk.merge_load, stop, *[current_risk.merge_load] * 3]
    )
    monkeypatch.setattr(
        current_risk, "merge_load", lambda *args: next(merge_side_effects)(*args)
    )
    with pytest.raises(InterruptedError):
        run()
    assert not current_risk.current_risk_table(spark, str(tmp_path)).read().isEmpty()

    latest_predictions_sql = """SELECT customer_id, arg_max(prediction_id, (batch_date, scored_at, prediction_id)) AS prediction_id
                FROM prediction_log WHERE customer_id IS NOT NULL AND risk_probability IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        run().select(ID, "prediction_id"), latest_predictions_sql, awkward_tables
    )
