"""Text quality classification using boosted trees over vocabulary-independent text statistics."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accountwatch.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from accountwatch.llm.learning import labelled_sample
from accountwatch.llm.texts import (
    TextChunk,
    Runs,
    to_list_array,
    code_points,
    find_runs,
    map_texts,
    iter_chunks,
    share,
    translate,
)

CHARACTER_KINDS = (
    "line_break",
    "space",
    "lower",
    "upper",
    "digit",
    "stop",
    "pause",
    "exclamation",
    "symbol",
)
_LINE_BREAK, _SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = (
    range(len(CHARACTER_KINDS))
)

STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "characters",
    "words",
    "mean_word_length",
    "one_character_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_pair_share",
    "top_pair_share",
    "mean_line_length",
    "repeated_line_share",
    "closed_line_share",
)

DEFAULT_BOOSTING = BoostingConfig()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    settings: BoostingConfig = DEFAULT_BOOSTING,
    seed: int = 42,
) -> BoostedTrees:
    """Train a binary classifier on at most ``max_rows`` labelled documents, selected by ``labelled_sample``.

    Features are computed on the executors, so no text is collected to the driver. If the labels are empty or
    contain a single class, the model gives every text the same score.
    """
    sample = labelled_sample(documents, labels, label, max_rows, seed)
    statistics = map_texts(
        lambda texts: to_list_array(text_statistics(texts)), "array<double>"
    )
    table = (
        sample.select("draw", "label", statistics.alias("statistics"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), settings)


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of label 1, using only the full ``text``. No shuffle is required.

    Null text is scored as empty text, whose statistics are all 0. Identical texts get identical scores, duplicate
    rows are preserved, empty input gives empty output, and an existing ``score`` column is overwritten.
    """
    get_model = share(documents.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(get_model().probability(text_statistics(texts))),
        "double",
    )
    return documents.withColumn("score", score)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per UTF-8 text. Words are split on whitespace and empty lines are ignored."""
    num_rows = len(texts)
    kind_counts = np.zeros((num_rows, len(CHARACTER_KINDS)), np.int64)
    chunk_runs = []
    for chunk in iter_chunks(texts, separator=b"\n"):
        counts, *runs = _scan(chunk)
        kind_counts[chunk.row : chunk.row + len(counts)] += counts
        chunk_runs.append(runs)
    kind_counts[:, _LINE_BREAK] -= 1
    words, lines, terminated_lines = map(Runs.joined, zip(*chunk_runs, strict=True))
    chunk_runs.clear()

    same_row = words.row[:-1] == words.row[1:]
    bigram_hashes = (words.digest[:-1] * np.uint64(3) + words.digest[1:])[same_row]

    char_count = kind_counts.sum(axis=1)
    word_count = np.bincount(words.row, minlength=num_rows)
    line_count = np.bincount(lines.row, minlength=num_rows)
    word_totals = (
        np.bincount(words.row, words.length, num_rows),
        np.bincount(words.row, words.length == 1, num_rows),
        *_count_duplicates(words.row, words.digest, num_rows),
        *_count_duplicates(words.row[1:][same_row], bigram_hashes, num_rows),
    )
    line_totals = (
        np.bincount(lines.row, lines.length, num_rows),
        _count_duplicates(lines.row, lines.digest, num_rows)[0],
        np.bincount(terminated_lines.row, minlength=num_rows),
    )
    return np.column_stack(
        [
            kind_counts / np.maximum(char_count, 1)[:, None],
            char_count,
            word_count,
            *(total / np.maximum(word_count, 1) for total in word_totals),
            *(total / np.maximum(line_count, 1) for total in line_totals),
        ]
    )


def _scan(chunk: TextChunk) -> tuple[np.ndarray, Runs, Runs, Runs]:
    """Return a chunk's character counts by row and kind, its words, its lines, and the lines ending in ``_STOP``."""
    codes, offsets = code_points(chunk.texts)
    kinds = translate(codes, _classify_character)
    num_rows = len(chunk.texts)
    bins = (
        np.repeat(np.arange(num_rows) * len(CHARACTER_KINDS), np.diff(offsets)) + kinds
    )
    counts = np.bincount(bins, minlength=num_rows * len(CHARACTER_KINDS)).reshape(
        num_rows, len(CHARACTER_KINDS)
    )

    def split_runs(max_separator_kind: int) -> Runs:
        runs = find_runs(
            (codes * (kinds > max_separator_kind)).astype(np.uint32), offsets
        )
        return runs._replace(row=chunk.row + runs.row)

    lines = split_runs(_LINE_BREAK)
    is_terminated = kinds[lines.end - 1] == _STOP
    return (
        counts,
        split_runs(_SPACE),
        lines,
        Runs(*(values[is_terminated] for values in lines)),
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    punctuation = {".?。？": _STOP, ",;:'\"-()’“”、，": _PAUSE, "!！": _EXCLAMATION}
    return next(
        (kind for chars, kind in punctuation.items() if character in chars), _SYMBOL
    )


def _count_duplicates(
    row: np.ndarray, digest: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per row, excluding first occurrences: in total, and for the most frequent item."""
    keys, counts = np.unique(
        (row << 44) | (digest >> 20).astype(np.int64), return_counts=True
    )
    max_duplicates = np.zeros(num_rows, np.int64)
    np.maximum.at(max_duplicates, keys >> 44, counts - 1)
    return np.bincount(keys >> 44, counts - 1, num_rows), max_duplicates
