"""Format conversation pairs for preference training as a shared prompt, two completions and their loss masks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwatch.llm.frames import pack_rows, unpack_rows

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4096

_TURNS_PER_CHUNK = 256
_RESULT_COLUMNS = (
    "prompt_turns",
    "prompt",
    "chosen",
    "rejected",
    "chosen_mask",
    "rejected_mask",
    "trainable",
)


class ChatTemplate(NamedTuple):
    """Renders a turn as ``before_role``, role, ``before_text``, text, ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def format_pairs(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render rows with ``chosen`` and ``rejected`` arrays of turns (``role``, ``text``), without a shuffle.

    ``prompt`` is the common prefix of both sides and is ``prompt_turns`` turns long. ``chosen`` and ``rejected`` are
    replaced by each side's remaining turns, so prompt plus completion gives the full conversation. ``chosen_mask`` and
    ``rejected_mask`` list the character spans (zero-based, end-exclusive) of each completion that contribute to the
    loss: the text and end marker of each turn of the trained role. A row is ``trainable`` if both masks are non-empty.

    Identical sides give empty completions, and a null or empty side gives an empty prompt. Null text is treated as
    empty and a null role as "unknown". Duplicate rows and other columns are preserved, but output columns overwrite
    existing columns of the same name. Empty input gives empty output.
    """

    def fill_nulls(name: str) -> Column:
        return F.coalesce(
            F.transform(
                name,
                lambda turn: F.struct(*_fill_turn_nulls(turn["role"], turn["text"])),
            ),
            F.array(),
        )

    packed = pack_rows(
        pairs,
        chosen=fill_nulls("chosen"),
        rejected=fill_nulls("rejected"),
        forked=F.lit(False),
    )
    return unpack_rows(_format_sides(packed, template), *_RESULT_COLUMNS)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two DataFrames of turns by conversation, chunk them as in ``gather_turns`` and apply ``format_chunks``.

    Turns match if their number, role and text are equal. A missing side gives an empty prompt.
    """
    chosen_df, rejected_df = (
        _entries(side, turns_per_part) for side in (chosen, rejected)
    )
    entries = chosen_df.withColumn("is_chosen", F.lit(True)).unionByName(
        rejected_df.withColumn("is_chosen", F.lit(False))
    )
    chunks = entries.groupBy("piece").agg(
        F.expr("sort_array(collect_set(entry) FILTER (WHERE is_chosen)) AS chosen"),
        F.expr(
            "sort_array(collect_set(entry) FILTER (WHERE NOT is_chosen)) AS rejected"
        ),
    )
    return format_chunks(chunks, template)


def gather_turns(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a sorted ``turns`` array per chunk.

    The chunk key, ``piece``, consists of ``conv_id`` and ``part``. A conversation stays in part 0 unless its turn
    numbers reach ``turns_per_part``, in which case it is split so that no task has to hold an oversized conversation.

    Null text is treated as empty and a null role as "unknown". Null turn numbers sort first, and null IDs form a
    single conversation. Rows are deduplicated, and distinct turns with the same number are ordered by role and text.
    Other columns are ignored, and empty input gives empty output.
    """
    return (
        _entries(turns, turns_per_part)
        .groupBy("piece")
        .agg(F.sort_array(F.collect_set("entry")).alias("turns"))
    )


def format_chunks(chunks: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Like ``format_pairs``, but for chunks with a ``piece`` key and ``chosen`` and ``rejected`` turn arrays.

    Returns one row per chunk with its ``conv_id`` and ``part``. The prompt ends in the first chunk where the sides
    diverge, so the chunks' texts can be concatenated in order. Only one flag per chunk is shuffled to find that chunk.
    """
    preceding = (
        Window.partitionBy("piece.conv_id")
        .orderBy("piece.part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = chunks.selectExpr("piece", "NOT (chosen <=> rejected) AS differs")
    diverged = flags.select(
        "piece", F.max("differs").over(preceding).alias("forked")
    ).where("forked")
    joined = chunks.select("piece", "chosen", "rejected").join(
        diverged.hint("shuffle_hash"), "piece", "left"
    )
    return _format_sides(joined, template).select("piece.*", *_RESULT_COLUMNS)


def _entries(turns: DataFrame, turns_per_part: int) -> DataFrame:
    if turns_per_part < 1:
        raise ValueError(f"A part needs at least one turn, but has {turns_per_part}")
    chunk_key = F.expr(
        f"struct(conv_id, greatest(turn div {turns_per_part:d}, 0) AS part) AS piece"
    )
    return turns.select(
        chunk_key,
        F.struct("turn", *_fill_turn_nulls(F.col("role"), F.col("text"))).alias(
            "entry"
        ),
    )


def _fill_turn_nulls(role: Column, text: Column) -> tuple[Column, Column]:
    return F.coalesce(role, F.lit(UNKNOWN_ROLE)).alias("role"), F.coalesce(
        text, F.lit("")
    ).alias("text")


def _format_sides(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace the turn arrays with the output columns. Rows that diverged earlier (``forked``) get an empty prompt."""
    prefix_len = "array_position(zip_with(chosen, rejected, (one, other) -> one <=> other) || array(false), false) - 1"
    chosen, rejected = (
        F.expr(f"slice({side}, prompt_turns + 1, size({side}))")
        for side in ("chosen", "rejected")
    )
    new_cols = {
        "prompt": _render(F.expr("slice(chosen, 1, prompt_turns)"), template),
        "chosen_mask": _loss_spans(chosen, template),
        "rejected_mask": _loss_spans(rejected, template),
    }
    masked = pairs.withColumn(
        "prompt_turns", F.expr(f"int(if(forked, 0, {prefix_len}))")
    ).withColumns(new_cols)
    rendered = masked.withColumns(
        {"chosen": _render(chosen, template), "rejected": _render(rejected, template)}
    )
    return rendered.withColumn(
        "trainable", F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    )


def _header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.before_text)
    )


def _body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(turn["text"], F.lit(template.after_text))


def _render(turns: Column, template: ChatTemplate) -> Column:
    return F.concat_ws(
        "",
        F.transform(
            turns, lambda turn: F.concat(_header(turn, template), _body(turn, template))
        ),
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from turn lengths, so template markers inside the text cannot shift the offsets."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_header(turn, template))
        end = start + F.length(_body(turn, template))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial = F.expr(
        "struct(0 AS end, cast(array() AS array<struct<start: int, end: int>>) AS spans)"
    )

    # Each append copies the whole array, so aggregate the turns of a long conversation in batches.
    def add_batch(acc: Column, offset: Column) -> Column:
        def concat_spans(batch: Column) -> Column:
            return F.struct(
                batch["end"].alias("end"),
                F.concat(acc["spans"], batch["spans"]).alias("spans"),
            )

        batch_initial = F.struct(
            acc["end"].alias("end"), initial["spans"].alias("spans")
        )
        return F.aggregate(
            F.slice(turns, offset + 1, _TURNS_PER_CHUNK),
            batch_initial,
            add_turn,
            concat_spans,
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns), F.lit(_TURNS_PER_CHUNK)), initial, add_batch
    )["spans"]
