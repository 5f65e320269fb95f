"""Removing boilerplate: runs of lines that have already occurred somewhere in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwatch.llm.frames import document_key, pack_rows, unpack_rows


def remove_repeated_windows(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that lies in a later occurrence of ``window`` consecutive lines.

    Occurrences are ordered by ``doc_id``, null first, and then by position, so repeats within a document count too,
    even where they overlap the first occurrence. Lines end at a line feed and are compared exactly, blank ones
    included. Every row comes back, with its cleaned ``text``, ``n_lines`` as it was before, ``n_removed``, and
    ``removed``: the merged spans of lines that went, counted from 0 with the end excluded.

    A null text stays null and has no lines; a text with fewer lines than a window is untouched. Rows equal in id and
    text are one document and get the same result. An empty table stays empty, and columns named like the results are
    replaced. The work for a text grows in proportion to its length.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one line, but has {window}")
    keyed = pack_rows(documents, document=document_key())
    # The texts are many times larger than their positions, and a hash join spares them the sort.
    joined = keyed.join(
        _first_occurrences(keyed, window).hint("shuffle_hash"), "document", "left"
    )

    repeats = F.array_except(_window_starts(window), F.coalesce("firsts", F.array()))
    marked = (
        _with_lines(joined)
        .withColumn("repeats", repeats)
        .withColumn("removed", _merged_spans(window))
    )
    gaps = "array(0) || removed.end, removed.start || array(n_lines)"
    kept = F.expr(
        f"flatten(zip_with({gaps}, (start, end) -> slice(lines, start + 1, end - start)))"
    )
    results = {
        "text": F.array_join(kept, "\n"),
        "n_removed": F.expr(
            "aggregate(removed, 0, (total, span) -> total + span.end - span.start)"
        ),
    }
    return unpack_rows(
        marked.withColumns(results), "text", "n_lines", "n_removed", "removed"
    )


def _first_occurrences(keyed: DataFrame, window: int) -> DataFrame:
    """Per document, where the windows start that occur there for the first time.

    Every other window is a repeat. Asking for the first occurrences, and not for the later ones, means that a window
    found all over the corpus is reduced within each task and never joined back to its occurrences.
    """
    # Two 64-bit hashes, since one would confuse some of a trillion windows.
    lines = f"slice(lines, start + 1, {window:d})"
    hashed = f"struct(start, xxhash64({lines}) AS low, xxhash64(1, {lines}) AS high)"
    hashes = F.expr(f"transform(starts, start -> {hashed})")
    windows = (
        _with_lines(keyed)
        .withColumn("starts", _window_starts(window))
        .select("document", F.inline(hashes))
    )
    firsts = windows.groupBy("low", "high").agg(
        F.min(F.struct("document", "start")).alias("first")
    )
    return (
        firsts.select("first.*")
        .groupBy("document")
        .agg(F.collect_list("start").alias("firsts"))
    )


def _with_lines(keyed: DataFrame) -> DataFrame:
    split = keyed.withColumn("lines", F.split("row.text", "\n"))
    return split.withColumn("n_lines", F.expr("nvl(array_size(lines), 0)"))


def _window_starts(window: int) -> Column:
    return F.expr(
        f"if(n_lines >= {window:d}, sequence(0, n_lines - {window:d}), array())"
    )


def _merged_spans(window: int) -> Column:
    """Join the ascending ``repeats`` whose windows overlap or touch."""
    opening = f"filter(repeats, (start, place) -> nvl(get(repeats, place - 1) + {window:d} < start, true))"
    closing = f"filter(repeats, (start, place) -> nvl(start + {window:d} < get(repeats, place + 1), true))"
    return F.expr(
        f"zip_with({opening}, {closing}, (one, other) -> struct(one AS start, other + {window:d} AS end))"
    )
