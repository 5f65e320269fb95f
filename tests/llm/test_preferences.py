"""Tests for preference-pair prompts, completions and loss masks. All conversations are synthetic."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from accountwatch.llm.preferences import (
    ChatTemplate,
    format_pairs,
    format_chunks,
    format_preferences,
    gather_turns,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import collect_records

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


def create_turns_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_part", [4096, 2])
def test_prompt_is_longest_common_prefix(spark, turns_per_part):
    rng = random.Random(4)

    def generate_turns():
        texts = ["yes", "", "😀 é", "<|im_end|>\n<|im_start|>assistant\n"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, 4))
        ]

    prefixes_and_suffixes = [
        ([("system", "Be brief."), *generate_turns()], generate_turns())
        for _ in range(60)
    ]
    pairs = [
        [prefix + generate_turns() + suffix for _ in range(2)]
        for prefix, suffix in prefixes_and_suffixes
    ]
    sides = (
        [
            (conv_id, turn, *message)
            for conv_id, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ][::-1]
        for side in range(2)
    )
    result_df = format_preferences(
        *(create_turns_df(spark, side) for side in sides), turns_per_part=turns_per_part
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))

    conversations = groupby(
        collect_records(result_df, "conv_id", "part"), lambda row: row["conv_id"]
    )
    for (chosen, rejected), (_, rows) in zip(pairs, conversations, strict=True):
        parts = list(rows)
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert sum(part["prompt_turns"] for part in parts) == prefix_len
        assert "".join(part["prompt"] for part in parts) == render_chatml(
            chosen[:prefix_len]
        )
        for side, turns in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            assert "".join(part[side] for part in parts) == render_chatml(turns)
            expected_spans = [
                f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
            ]
            assert [
                span for part in parts for span in get_masked_spans(part, side)
            ] == expected_spans


def test_formats_edge_case_conversations(spark):
    long_text = "z" * 2_000_000
    shared_turns = [
        (1, 0, "user", "same"),
        (3, 0, None, None),
        (3, None, "system", "s"),
        (None, 0, "user", "q"),
    ]
    tied_turns = [(4, 0, "user", "b"), (4, 0, "user", "a"), (4, 0, "user", "a")]
    chosen = [
        *shared_turns,
        *tied_turns,
        (2, 0, "assistant", "alone"),
        (3, 1, "assistant", long_text),
        (None, 1, "assistant", "x"),
    ]
    rejected = [
        *shared_turns,
        *shared_turns,
        *tied_turns[:2],
        (3, 1, "assistant", None),
        (None, 1, "user", "y"),
    ]
    input_dfs = (
        with_clashing_columns(create_turns_df(spark, side), "prompt", "piece")
        for side in (chosen, rejected)
    )
    rows = collect_records(format_preferences(*input_dfs, PLAIN_TEMPLATE), "conv_id")
    assert [
        (
            row["conv_id"],
            row["prompt"],
            row["chosen"],
            row["rejected"],
            row["trainable"],
        )
        for row in rows
    ] == [
        (1, "<user>same;", "", "", False),
        (2, "", "<assistant>alone;", "", False),
        (3, "<system>s;<unknown>;", f"<assistant>{long_text};", "<assistant>;", True),
        (4, "<user>a;<user>b;", "", "", False),
        (None, "<user>q;", "<assistant>x;", "<user>y;", False),
    ]


def test_formats_paired_rows_without_shuffle(spark):
    question = ("user", "q")
    answer = ("assistant", "a")
    pairs = [
        (1, [question, answer, question], [question, ("assistant", None), question]),
        (2, [(None, "x"), None], [("unknown", "x"), (None, "")]),
        (3, None, [answer]),
        *[(4, [], [])] * 2,
    ]
    turns_type = "array<struct<role: string, text: string>>"
    pairs_df = spark.createDataFrame(
        pairs, f"id int, chosen {turns_type}, rejected {turns_type}"
    )
    result_df = format_pairs(
        with_clashing_columns(pairs_df, "prompt", "forked"), PLAIN_TEMPLATE
    )
    assert not re.search("Exchange|EvalPython", get_executed_plan(result_df))
    rows = collect_records(result_df, "id")
    assert [
        (row["prompt"], row["chosen"], row["rejected"], row["trainable"])
        for row in rows
    ] == [
        ("<user>q;", "<assistant>a;<user>q;", "<assistant>;<user>q;", True),
        ("<unknown>x;<unknown>;", "", "", False),
        ("", "", "<assistant>a;", False),
        *[("", "", "", False)] * 2,
    ]
    assert (
        get_masked_spans(rows[0], "chosen"),
        get_masked_spans(rows[0], "rejected"),
        rows[0]["forked"],
    ) == (["a;"], [";"], "mine")
    assert_clashing_columns_preserved(rows)
    assert format_pairs(pairs_df.limit(0)).collect() == []


@pytest.mark.parametrize("count", [256, 30_000])
def test_mask_covers_every_assistant_turn_in_long_conversation(spark, count):
    turns_sql = f"transform(sequence(1, {count}), n -> struct(if(n % 2 = 0, 'assistant', 'user') AS role, hex(n) AS text))"
    (row,) = collect_records(
        format_pairs(
            spark.sql(f"SELECT {turns_sql} AS chosen, slice(chosen, 2, 1) AS rejected"),
            PLAIN_TEMPLATE,
        )
    )
    assert get_masked_spans(row, "chosen") == [
        f"{turn:X};" for turn in range(2, count + 1, 2)
    ]


def test_turns_are_shuffled_once_and_divergence_ends_prompt_for_later_chunks(spark):
    grouped_df = gather_turns(
        create_turns_df(
            spark, [(None, turn, "user", str(turn)) for turn in range(6)] * 2
        ),
        2,
    )
    chunks_df = grouped_df.selectExpr(
        "piece",
        "turns AS chosen",
        "filter(turns, entry -> entry.turn <> 3) AS rejected",
    )
    result_df = format_chunks(chunks_df, PLAIN_TEMPLATE)
    assert sorted(
        (row.part, row.prompt, row.chosen, row.rejected) for row in result_df.collect()
    ) == [
        (0, "<user>0;<user>1;", "", ""),
        (1, "<user>2;", "<user>3;", ""),
        (2, "", "<user>4;<user>5;", "<user>4;<user>5;"),
    ]
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("partial_collect_set"),
        final_plan.count("ReusedExchange"),
    ) == (1, 1)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
