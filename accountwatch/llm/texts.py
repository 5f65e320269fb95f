"""Vectorized NumPy processing of a text column in bounded slices, each decoded into one array of code points."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
PIECE_BYTES = 1 << 19

# Fixed per-row overhead, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64

_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Row index, end offset, length and 64-bit hash of each maximal run of non-zero symbols, such as a word or line."""

    row: np.ndarray
    end: np.ndarray
    length: np.ndarray
    digest: np.ndarray

    @classmethod
    def joined(cls, chunk_runs: Sequence[Self]) -> Self:
        """Concatenate the runs of several chunks. End offsets remain relative to each chunk."""
        return cls(*map(np.concatenate, zip(*chunk_runs, strict=True)))


class TextChunk(NamedTuple):
    """Whole ``texts`` starting at ``row``, or part of that row's text at character offset ``start``, on ``line``."""

    row: int
    start: int
    texts: pa.Array
    line: int = 0


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the ``text`` column one slice at a time, treating null as empty."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in slices(texts, slice_bytes)]
        )
        release_memory()
        return results

    return apply_to_slices(
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Split on row boundaries, so that each slice holds at most ``slice_bytes`` in addition to its first text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1),
        len(texts),
    ]
    return [texts[start:end] for start, end in pairwise(boundaries)]


def iter_chunks(texts: pa.Array, separator: bytes = rb"\s") -> Iterator[TextChunk]:
    """Yield UTF-8 texts as ordered chunks, splitting long texts at the next ``separator`` after every ``PIECE_BYTES``.

    The separator must match one ASCII character. It is dropped, and the line feed added by ``code_points`` replaces it.
    """
    separator_regex = re.compile(separator)
    next_row = 0
    for row in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > PIECE_BYTES
    ).tolist():
        if next_row < row:
            yield TextChunk(next_row, 0, texts[next_row:row])
        text = memoryview(texts[row].as_buffer())
        offset = 0
        start = 0
        line = 0
        while offset <= len(text):
            match = separator_regex.search(text, offset + PIECE_BYTES)
            chunk = bytes(text[offset : match.start() if match else None])
            yield TextChunk(row, start, pa.array([chunk], pa.binary()), line)
            line += chunk.count(b"\n") + bool(match and match[0] == b"\n")
            offset = offset + len(chunk) + 1
            start = start + len(chunk.decode(errors="replace")) + 1
        next_row = row + 1
    if next_row < len(texts) or not next_row:
        yield TextChunk(next_row, 0, texts[next_row:])


def share[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass's fields and return a function that rebuilds it in a task.

    Only the fields are broadcast because the class may not be importable on executors.
    """
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each terminated by a line feed, and the row offsets."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return points.astype(np.intp), np.cumsum([0, *map(len, decoded)])


def translate(points: np.ndarray, map_char: Callable[[str], int]) -> np.ndarray:
    """Map code points to integers through a lookup table, calling ``map_char`` once per distinct character."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[distinct_points] = [map_char(chr(point)) for point in distinct_points]
    return lookup.take(points)


def fold_letter(character: str) -> int:
    """Return the case-folded code point of a letter, mark or digit, or 0 for a word separator."""
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def find_runs(symbols: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find all runs and compute their polynomial hashes modulo 2**64. Equal runs have equal hashes across slices."""
    boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers = np.cumprod(np.full(len(symbols), _BASE, np.uint64))
    sums = np.add.reduceat(symbols * powers, starts)
    digest = sums * powers[::-1][starts] * np.uint64(pow(_BASE, -len(symbols), 1 << 64))
    digest = (digest ^ (digest >> 32)) * np.uint64(_BASE)
    return Runs(
        offsets_to_row_indices(starts, offsets),
        ends,
        ends - starts,
        digest ^ (digest >> 29),
    )


def offsets_to_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position. ``positions`` must be sorted in ascending order."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
