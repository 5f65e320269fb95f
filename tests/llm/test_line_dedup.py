"""Test line-window deduplication against a sequential, single-pass reference implementation."""

import random
import re

import pytest

from accountwatch.llm.line_dedup import remove_repeated_windows
from accountwatch.llm.queries import deduplicated_lines
from accountwatch.llm.queries_sql import DEDUPLICATED_LINES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_records


def brute_force_line_dedup(texts, window_size):
    """Yield each deduplicated text and the indices of its removed lines."""
    seen = set()
    for text in texts:
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window_lines = tuple(lines[start : start + window_size])
            removed.update(
                range(start, start + window_size) if window_lines in seen else ()
            )
            seen.add(window_lines)
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_windows_and_merges_spans(spark, window):
    rng = random.Random(3)
    lines = ["a", "b", "ab", "", "c ", "c", "é\r"]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(40)
    ]
    documents = with_clashing_columns(
        make_documents_df(spark, enumerate(texts)), "removed", "n_lines"
    )
    results = collect_records(remove_repeated_windows(documents, window), "doc_id")
    for row, (text, removed) in zip(
        results, brute_force_line_dedup(texts, window), strict=True
    ):
        assert (row["text"], row["n_removed"]) == (text, len(removed))
        assert [
            line
            for span in row["removed"]
            for line in range(span["start"], span["end"])
        ] == removed
        assert not {span["end"] for span in row["removed"]} & {
            span["start"] for span in row["removed"]
        }
    assert_clashing_columns_preserved(results)


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [(2, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (None, "b\nc\nd"), (5, "a\nb\nc")]
    results = collect_records(
        remove_repeated_windows(make_documents_df(spark, rows)), "doc_id"
    )
    assert [(row["doc_id"], row["text"]) for row in results] == [
        (2, "a"),
        (2, "a"),
        (5, ""),
        (None, "b\nc\nd"),
    ]


def test_long_text_is_fully_deduplicated(spark):
    text = "\n".join(f"own {i}\nmenu\nlogin\nimprint" for i in range(50_000))
    ((expected, removed),) = brute_force_line_dedup([text], 3)
    (row,) = collect_records(
        remove_repeated_windows(make_documents_df(spark, [(1, text)]).repartition(2))
    )
    assert (row["text"], row["n_removed"], len(row["removed"])) == (
        expected,
        len(removed),
        49_999,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_tables):
    deduplicated_df = deduplicated_lines(spark, medium_tables)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduplicated_df))
    assert_matches_sql(deduplicated_df, DEDUPLICATED_LINES, medium_tables)
