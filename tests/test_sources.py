"""Tests for input reading and validation, and the versioned tables and progress records that make jobs restartable."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from accountwatch.jobs.ingest import ingest_snapshot
from accountwatch.jobs.inputs import read_batches, read_training_data
from accountwatch.schema import ID, INPUTS, LABEL
from accountwatch.sources import versioned
from accountwatch.sources.progress import ProgressTracker
from accountwatch.sources.readers import read_source
from accountwatch.sources.versioned import VersionedTable
from accountwatch.sources.workspace import get_checkpoint_dir
from accountwatch.sources.writers import write_csv, write_table
from accountwatch.validation import InvalidDataError
from tests.support import (
    frame,
    generate_accounts,
    collect_records,
    write_parquet,
    store_csv,
)


def read_accounts(spark, path):
    return read_source(spark, str(path), "account_snapshots", "Snapshot")


@pytest.mark.parametrize(
    "texts",
    [
        [
            " padded ",
            'a "b", c',
            "back\\slash\\",
            "#hash",
            " ",
            '"',
            '""',
            '\\"',
            '","',
            "\t",
            "x" * 50_000,
        ],
        ["\U0001f600", "e\u0301", "\ufeffmarked", "a\u2028b", "a\x85b", "\xa0", "a\0b"],
        ["two\nlines", 'and "a\nquote', "\n"],
        ["carriage\rreturn", "both\r\nkinds", "feed\n"],
    ],
    ids=["quotes and spaces", "unicode", "line feeds", "carriage returns"],
)
def test_csv_round_trip_is_exact(spark, tmp_path, texts):
    accounts = generate_accounts(len(texts))
    for account, text in zip(accounts, texts, strict=True):
        account.update(
            customer_id=f"{text}{account[ID]}",
            region=text,
            monthly_spend=account["monthly_spend"] / 3e9,
        )
    write_csv(frame(spark, "account_snapshots", accounts), str(tmp_path), "export")
    assert collect_records(read_accounts(spark, tmp_path / "export"), ID) == sorted(
        accounts, key=lambda row: row[ID]
    )


def test_csv_parses_numeric_formats_and_null_markers(spark, tmp_path):
    raw_values = {
        "account_age_months": "12.0",
        "monthly_spend": " 1e3 ",
        "region": "N/A",
        "failed_interactions": "-inf",
    }
    (row,) = collect_records(
        read_accounts(
            spark, store_csv(tmp_path / "a.csv", [generate_accounts(1)[0] | raw_values])
        )
    )
    assert [row[name] for name in raw_values] == [12, 1000.0, None, None]


def test_reads_compressed_csv_with_byte_order_mark(spark, tmp_path):
    accounts = generate_accounts(3)
    with gzip.open(
        tmp_path / "a.csv.gz", "wt", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows(
            [accounts[0].keys(), *(account.values() for account in accounts)]
        )
    assert collect_records(read_accounts(spark, tmp_path), ID) == accounts


def test_detects_partitioned_csv_regardless_of_extension(spark, tmp_path):
    partition_dir = tmp_path / "batch_date=2025-01-06"
    partition_dir.mkdir()
    store_csv(partition_dir / "export.txt", generate_accounts(2))
    assert [
        str(row["batch_date"])
        for row in collect_records(read_batches(spark, str(tmp_path)))
    ] == ["2025-01-06"] * 2
    assert read_batches(spark, f"{partition_dir}/*").count() == 2


@pytest.mark.parametrize(
    ("column", "text"), [("monthly_spend", "lots"), ("support_ticket_count", "2.5")]
)
def test_cast_error_reports_column_and_value(spark, tmp_path, column, text):
    path = store_csv(tmp_path / "a.csv", [generate_accounts(1)[0] | {column: text}])
    df = read_source(spark, path, "account_snapshots", "Snapshot", whole_counts=True)
    with pytest.raises(
        PySparkException, match=f"{column} must be .* but holds: {text}"
    ):
        df.collect()


def write_csv_with_raw_notes(path, notes):
    """Write 200 accounts with a trailing, unescaped note column so that tests can inject malformed quoting."""
    store_csv(
        path,
        [
            account | {"note": f"<{index}>"}
            for index, account in enumerate(generate_accounts(200))
        ],
    )
    text = path.read_text()
    for index, note in notes.items():
        text = text.replace(f"<{index}>", note)
    path.write_text(text)


@pytest.mark.parametrize("later_note", ["plain", '"call again', '"closed, properly"'])
def test_unclosed_quote_reports_file_name_and_writes_no_output(
    spark, tmp_path, later_note
):
    write_csv_with_raw_notes(tmp_path / "fine.csv", {3: '"two\nlines"'})
    write_csv_with_raw_notes(tmp_path / "torn.csv", {50: '"call back', 120: later_note})
    with pytest.raises(InvalidDataError, match="not properly closed: .*/torn.csv"):
        ingest_snapshot(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_multiline_csv_keeps_other_files_splittable(spark, tmp_path, configured):
    configured("spark.sql.files.maxPartitionBytes", "4000")
    write_csv_with_raw_notes(tmp_path / "broken.csv", {3: '"two ""real""\n\nlines"'})
    write_csv_with_raw_notes(tmp_path / "plain.csv", {7: 'a 5" disk'})
    metadata_columns = {
        "file": F.expr("substring_index(input_file_name(), '/', -1)"),
        "task": F.spark_partition_id(),
    }
    accounts_pdf = (
        read_accounts(spark, tmp_path).withColumns(metadata_columns).toPandas()
    )
    assert accounts_pdf["file"].value_counts().to_dict() == {
        "broken.csv": 200,
        "plain.csv": 200,
    }
    assert {'two "real"\n\nlines', 'a 5" disk'} < set(accounts_pdf["note"])
    assert accounts_pdf.loc[accounts_pdf["file"] == "plain.csv", "task"].nunique() > 1


def test_missing_and_empty_sources_raise_clear_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Snapshot does not exist"):
        read_accounts(spark, tmp_path / "nowhere")
    with pytest.raises(InvalidDataError, match="Snapshot is empty"):
        read_accounts(spark, tmp_path)
    (tmp_path / "blank.csv").touch()
    with pytest.raises(InvalidDataError, match="Snapshot is empty"):
        read_accounts(spark, tmp_path)


def test_error_lists_all_missing_columns_numeric_first(spark, tmp_path):
    path = store_csv(
        tmp_path / "a.csv",
        generate_accounts(2),
        without=("region", "severity_low_count", LABEL),
    )
    with pytest.raises(
        InvalidDataError, match="columns: severity_low_count, region, risk_label$"
    ):
        read_training_data(spark, path)


@pytest.mark.parametrize(
    ("labels", "message"),
    [
        ([], "is empty"),
        ([0, 1, None], "no risk_label in 1 of 3"),
        ([0, 1, 2], "other than 0 or 1"),
        ([1], "one class"),
    ],
)
def test_invalid_labels_are_rejected(spark, tmp_path, labels, message):
    path = write_parquet(
        tmp_path, "account_snapshots", [{LABEL: label} for label in labels]
    )
    with pytest.raises(InvalidDataError, match=message):
        read_training_data(spark, path)


def test_generated_ids_follow_file_and_row_order(spark, tmp_path, configured):
    configured("spark.sql.files.maxPartitionBytes", "2000")
    accounts = [
        account | {"renewal_due_days": index}
        for index, account in enumerate(generate_accounts(200), 1)
    ]
    store_csv(tmp_path / "a.csv", accounts[:70], without=(ID,))
    store_csv(tmp_path / "b.csv", accounts[70:], without=(ID,))
    batch_df = read_batches(spark, str(tmp_path))
    assert batch_df.columns == [ID, *INPUTS, "batch_date"]
    assert [row[ID] for row in collect_records(batch_df, "renewal_due_days")] == [
        f"UPLOAD-{n:06d}" for n in range(1, 201)
    ]


def test_table_overwrite_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_upsert_compacts_only_small_versions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_AT_LEAST", 3)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.upsert(0, spark.range(50_000).selectExpr("id", "0 AS written"))
    for version in range(1, 5):
        table.upsert(
            version,
            spark.range(version, version + 2).selectExpr("id", f"{version} AS written"),
        )
    table.upsert(4, spark.range(9).selectExpr("id", "-1 AS written"))
    assert [row["written"] for row in collect_records(table.read(), "id")] == [
        0,
        1,
        2,
        3,
        4,
        4,
    ] + [0] * 49_994
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        f"{0:09}-{0:09}",
        f"{1:09}-{4:09}",
    }
    previous_df = table.read_before(3, table.read(), only=spark.range(5))
    assert [row["written"] for row in collect_records(previous_df, "id")] == [
        0,
        1,
        2,
        2,
        0,
    ]


def test_failed_update_leaves_table_readable_and_can_be_retried(
    spark, tmp_path, configured
):
    configured("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(0, spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            1, spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert (table.read().count(), table.next_version()) == (3, 1)
    table.replace(1, spark.range(100))
    assert table.read().count() == 100


def test_progress_persists_across_restarts_and_ignores_truncated_file(spark, tmp_path):
    ProgressTracker(spark, str(tmp_path)).record({"scoring": "monday"})
    restarted_tracker = ProgressTracker(spark, str(tmp_path))
    assert restarted_tracker.is_done("scoring", "monday")
    assert not restarted_tracker.is_done("scoring", "tuesday")

    corrupt_dir = tmp_path / "torn"
    corrupt_dir.mkdir()
    # The JSON is deliberately truncated to simulate an interrupted write.
    (corrupt_dir / "_progress.json").write_text('{"scoring": "mon')
    assert not ProgressTracker(spark, str(corrupt_dir)).is_done("scoring", "monday")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
