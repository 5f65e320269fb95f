"""Test q-gram filtering and alignment against brute-force edit distance, using synthetic items and edits."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from accountwatch.llm import qgrams
from accountwatch.llm.decontamination import drop_contaminated, flag_contaminated
from accountwatch.llm.qgrams import MatchingConfig, PassageIndex
from accountwatch.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    to_utf8_array,
    with_clashing_columns,
)
from tests.support import collect_records


def plain(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def brute_force_edit_distance(item, text, config):
    """Return the minimum edit distance (full DP) of item substrings within the length and edit limits, or None."""
    item_chars = np.array(list(item), "U1")
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    min_length = max(config.min_length, min(len(item), config.passage_length))
    dp = np.zeros((len(item), len(text) + 1), int)
    distances = []
    for length in range(1, len(item) + 1):
        dp = dp[: len(item) + 1 - length]
        substitution_costs = dp[:, :-1] + (text_chars != item_chars[length - 1 :, None])
        dp = np.minimum(dp + 1, np.insert(substitution_costs, 0, length, axis=1))
        dp = np.minimum.accumulate(dp - offsets, axis=1) + offsets
        if dp.min() > config.budget(len(item)):
            break
        if length >= min_length and dp.min() <= config.budget(length):
            distances.append(int(dp.min()))
    return min(distances, default=None)


def apply_random_edits(rng, text, num_edits):
    operations = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for operation in rng.choices(operations, k=num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + "x" * (operation != "delete")
            + text[position + (operation != "insert") :]
        )
    return text


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("hits_at_once", [1 << 20, 1])
@pytest.mark.parametrize(
    "matching",
    [MatchingConfig(), MatchingConfig(0.2, 4, 30, 10), MatchingConfig(error_rate=0)],
)
def test_search_matches_brute_force_edit_distance(matching, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(10)
    items = [plain(generate_text(rng, words)) for words in (5, 9, 16, 40)] + ["ab" * 30]
    texts = [
        apply_random_edits(rng, item, len(item) * percent // 100).join(
            generate_text(rng, rng.randint(0, 4)) for _ in range(2)
        )
        for item in items
        for percent in (0, 4, 8, 10, 10, 11, 12, 14, 20, 23, 30)
    ]
    texts += [items[2][:45], items[2][45:]]
    excerpts = [items[3][rng.randrange(100) :][:length] for length in range(60, 160, 2)]
    texts += [
        f"{generate_text(rng, 3)} {apply_random_edits(rng, excerpt, len(excerpt) // 9)} {generate_text(rng, 3)}"
        for excerpt in excerpts
    ]
    results = PassageIndex.build(
        range(len(items)), to_utf8_array(items), matching
    ).search(to_utf8_array(texts))

    for text, matches in zip(texts, results, strict=True):
        distances = [
            brute_force_edit_distance(item, plain(text), matching) for item in items
        ]
        expected = {
            item_id: edits
            for item_id, edits in enumerate(distances)
            if edits is not None
        }
        assert {
            match.item_id: match.edits
            for match in sorted(matches, key=lambda match: -match.edits)
        } == expected
    assert 5 <= sum(map(bool, results)) < len(texts)


@pytest.mark.parametrize("words", [18, 60])
@pytest.mark.parametrize("length", [70, 100])
def test_finds_excerpt_at_every_offset(words, length):
    item = plain(generate_text(random.Random(words), words))
    excerpts = [
        item[start : start + length].strip() for start in range(len(item) - length + 1)
    ]
    results = PassageIndex.build([1], to_utf8_array([item]), MatchingConfig()).search(
        to_utf8_array(f"123 {text} 456" for text in excerpts)
    )
    assert len(results) > 10
    assert results == [[(1, 4, 4 + len(text), 0)] for text in excerpts]


def test_long_excerpt_matches_with_all_edits_in_the_middle():
    item = plain(generate_text(random.Random(4), 60)).replace(" ", "")
    texts = [item[20:65] + "x" * edits + item[65 + edits : 120] for edits in (10, 12)]
    assert PassageIndex.build([1], to_utf8_array([item]), MatchingConfig()).search(
        to_utf8_array(texts)
    ) == [[(1, 0, 100, 10)], []]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_flags_and_drops_contaminated_documents_among_edge_case_rows(
    spark, block_bytes
):
    rng = random.Random(11)
    first, second, null_id_text = (plain(generate_text(rng, 40)) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (7, second),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "x"),
        (6, "?"),
    ]
    uppercased = first.upper().replace(" ", " --\n")
    long_text = generate_text(rng, 300_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"😀 «{uppercased}» and on"),
        (11, f"{long_text} {second}"),
        (12, first[:60]),
    ]
    documents = with_clashing_columns(
        make_documents_df(spark, [*rows, (None, null_id_text), (None, null_id_text)]),
        "matches",
    )

    flagged_df = flag_contaminated(
        documents,
        with_clashing_columns(make_benchmark_df(spark, items)),
        block_bytes=block_bytes,
    )
    results = collect_records(flagged_df, "doc_id")
    suffix_match = (len(long_text) + 1, len(long_text) + 1 + len(second), 0)
    assert [
        (row["doc_id"], [tuple(m.values()) for m in row["matches"]])
        for row in results
        if row["contaminated"]
    ] == [
        (3, [(5, 0, 1, 0)]),
        (10, [(1, 3, 3 + len(uppercased), 0)]),
        (11, [(2, *suffix_match), (7, *suffix_match)]),
        *[(None, [(-1, 0, len(null_id_text), 0)])] * 2,
    ]
    assert_clashing_columns_preserved(results)
    clean_df = drop_contaminated(
        documents, make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    assert clean_df.columns == documents.columns
    assert [row["doc_id"] for row in collect_records(clean_df, "doc_id")] == [
        0,
        1,
        2,
        4,
        5,
        12,
    ]


@pytest.mark.parametrize("piece_bytes", [1 << 19, 1, 40])
def test_short_item_matches_only_whole_lines(monkeypatch, piece_bytes):
    monkeypatch.setattr("accountwatch.llm.texts.PIECE_BYTES", piece_bytes)
    filler = "and so on " * 50
    expected = {
        "WHO  wrote it": [(0, 0, 13, 0)],
        "Who\nwrote it?": [(0, 0, 12, 0)],
        "問\n日本の首都はどこですか。\r\n答": [(1, 2, 13, 0)],
        f"{filler}\n - Who wrote it? \n{filler}": [(0, 504, 516, 0)],
        f"{filler}who wrote it\nwho wrote it {filler}": [],
        "who wrote": [],
        "it": [],
        "": [],
    }
    index = PassageIndex.build(
        [0, 1],
        to_utf8_array(["Who wrote it?", "日本の首都はどこですか？"]),
        MatchingConfig(),
    )
    assert index.search(to_utf8_array(expected)) == list(expected.values())


def test_logs_count_of_unsearchable_items(spark, caplog):
    benchmark = make_benchmark_df(spark, enumerate([None, "", "?!", "Why?"]))
    assert (
        drop_contaminated(
            make_documents_df(spark, enumerate(["why", "why not", "?!"])), benchmark
        ).count()
        == 2
    )
    assert "not searched, as they have no letter or digit: 3" in caplog.text


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(random.Random(1), 30))]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [(1, "...")])
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        plain(text)
        for text in pq.read_table(f"{medium_tables}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    texts = map(
        plain,
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist(),
    )
    expected_flags = [any(item in text for item in items) for text in texts]
    flagged_df = benchmark_contamination(spark, medium_tables)
    assert "Exchange" not in get_executed_plan(flagged_df)
    assert get_executed_plan(flagged_df).count("over_texts") == 1
    assert [
        row["contaminated"] for row in collect_records(flagged_df, "doc_id")
    ] == expected_flags
    assert any(expected_flags)
