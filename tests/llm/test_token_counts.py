"""Tests for token counting, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from accountwatch.llm import queries, token_counts
from accountwatch.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    to_utf8_array,
    with_clashing_columns,
)
from tests.support import collect_records

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


def count_reference_tokens(texts, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / tokenizer_file))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert (
        count_merges(list("aaaaa"), {("a", "a"): 0, ("aa", "a"): 1, ("aa", "aaa"): 2})
        == 4
    )
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_random_text(file, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(5)
    fragments = [
        *"aeSt ' \t\n.!1²ßΣİ\u0301\u00a0\x1c\x00😀東",
        "the",
        "'ll",
        "'T",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(20)) for _ in range(300)
    ]
    counter = TokenCounter.load(TOKENIZER_DIR / file)
    assert counter.count(
        to_utf8_array(texts)[3:]
    ).to_pylist() == count_reference_tokens(texts[3:], file)
    assert len(counter.remembered) <= 50


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        "many words, " * 100_000,
        "a<|startoftext|>b",
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "x"), (None, "x")]),
        "n_tokens",
    )
    rows = collect_records(count_tokens(documents_df, queries.TOKENIZER_FILE), "doc_id")
    assert [row["n_tokens"] for row in rows] == count_reference_tokens(
        [*texts, "x", "x"]
    )
    assert_clashing_columns_preserved(rows)
    assert (
        count_tokens(
            make_documents_df(spark, []), queries.TOKENIZER_FILE, str(TOKENIZER_DIR)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads((TOKENIZER_DIR / queries.TOKENIZER_FILE).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter.load(tmp_path / "dropout.json")


def test_token_counts_query_matches_reference_for_every_document(spark, small_tables):
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_records(queries.token_counts(spark, small_tables), "doc_id")
    assert [(row["n_bytes"], row["n_tokens"], row["over_limit"]) for row in rows] == [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, count_reference_tokens(texts), strict=True)
    ]
