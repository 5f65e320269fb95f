"""Score toxicity with FTRL-proximal logistic regression (McMahan et al., 2013) over hashed word patterns.

Features are binary indicators for words, word n-grams and skip-grams rather than counts or frequencies, so an
insult has the same weight regardless of text length. The L1 penalty drives nearly all weights to zero.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.llm.learning import labelled_sample, sigmoid
from accountwatch.llm.texts import (
    code_points,
    find_runs,
    fold_letter,
    map_texts,
    iter_chunks,
    release_memory,
    share,
    slices,
    translate,
)
from accountwatch.operators.lookup import collect_bounded

# Limit the number of weights because they are broadcast.
MAX_WEIGHTS = 1 << 20

# Approximate number of feature occurrences per hash range when counting the sample's features.
FEATURES_AT_ONCE = 1 << 24

# Bias feature present in every text; its weight is the intercept.
_CONSTANT = 0

_SIEVE_BITS = 20
_PATTERN_MULTIPLIER = 0xD6E8FEB86659FD93

Patterns = Sequence[tuple[int, ...]]


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the regularisation strengths; if ``l1 >= epochs``, no single document can give a feature a
    non-zero weight. If ``dropout`` is set, features with non-zero weights are trained for another ``epochs`` epochs,
    with that fraction dropped at each step, so that an insult is predictive even without co-occurring features.
    Each pattern lists word offsets: (0, 1) is a bigram, and (0, 2) is a skip-gram that skips one word.
    """

    alpha: float = 12.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    epochs: int = 6
    dropout: float = 0.5
    patterns: Patterns = ((0,), (0, 1), (0, 2), (0, 3))


DEFAULT_FTRL = FtrlConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of ``features`` (32-bit hashes in ascending order) and their non-zero ``weights``."""

    patterns: Patterns
    features: np.ndarray
    weights: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Score UTF-8 texts. A small hash-prefix filter rejects most features before the binary search."""
        prefix_filter = np.zeros(1 << _SIEVE_BITS, bool)
        prefix_filter[self.features >> (32 - _SIEVE_BITS)] = True
        matched_keys = []
        for rows, hashes in _iter_feature_hashes(texts, self.patterns):
            candidates = np.flatnonzero(
                prefix_filter.take(hashes >> (32 - _SIEVE_BITS))
            )
            indices = (
                np.searchsorted(self.features, hashes[candidates], side="right") - 1
            )
            matched_keys.append(
                ((rows[candidates] << 32) | indices)[
                    self.features[indices] == hashes[candidates]
                ]
            )
        rows, indices = np.divmod(_distinct(np.concatenate(matched_keys)), 1 << 32)
        return sigmoid(np.bincount(rows, self.weights[indices], len(texts)))


class _DiskBackedExamples:
    """Labelled uint32 arrays, spilled to disk so that only one is in memory at a time."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._entries: list[tuple[int, int, float]] = []

    def __len__(self) -> int:
        return len(self._entries)

    def __iter__(self) -> Iterator[tuple[np.ndarray, float]]:
        for offset, size, label in self._entries:
            self._file.seek(offset)
            yield np.frombuffer(self._file.read(size), np.uint32), label

    def append(self, values: np.ndarray, label: float) -> None:
        self._entries.append(
            (self._file.seek(0, os.SEEK_END), self._file.write(values), label)
        )

    def shrink(self, index: int, values: np.ndarray) -> None:
        """Overwrite an example in place. ``values`` must be no longer than the array it replaces."""
        offset, _, label = self._entries[index]
        self._entries[index] = (
            self._file.seek(offset),
            self._file.write(values),
            label,
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 50_000,
    settings: FtrlConfig = DEFAULT_FTRL,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a binary text classifier on at most ``max_rows`` labelled documents, sampled by ``labelled_sample``.

    FTRL is sequential and its L1 penalty needs all evidence for a feature in one place, so the whole sample streams
    through a single task regardless of size. With no labelled rows, every score is 0.5.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled_batches = (
            (batch["text"], batch["label"].to_numpy()) for batch in batches
        )
        features, weights = learn_from_batches(labelled_batches, settings)
        release_memory()
        yield pa.record_batch({"feature": features, "weight": weights})

    sample = labelled_sample(documents, labels, label, max_rows, seed)
    ordered = (
        sample.repartition(1)
        .sortWithinPartitions("draw")
        .selectExpr("label", "binary(nvl(text, '')) AS text")
    )
    weights_df = ordered.mapInArrow(train_partition, "feature bigint, weight double")
    model = collect_bounded(weights_df, MAX_WEIGHTS, "weights; raise l1").sort_by(
        "feature"
    )
    return ToxicityModel(
        settings.patterns, model["feature"].to_numpy(), model["weight"].to_numpy()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, using only the full ``text``. Requires no shuffle.

    Words are case-insensitive runs of letters and digits. Null and empty texts are scored by the intercept alone.
    Identical texts get identical scores, duplicates are preserved, and empty input gives empty output. An existing
    ``score`` column is overwritten.
    """
    get_model = share(documents.sparkSession, model)
    return documents.withColumn(
        "score",
        map_texts(lambda texts: pa.array(get_model().probability(texts)), "double"),
    )


def learn_weights(
    texts: pa.Array, labels: np.ndarray, settings: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-proximal over the examples in order and return the features and weights, omitting zero weights."""
    return learn_from_batches([(texts, labels)], settings)


def learn_from_batches(
    batches: Iterable[tuple[pa.Array, np.ndarray]], settings: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``learn_weights``, but train one model across all batches, spilling their features to a temporary file."""
    with tempfile.TemporaryFile() as file:
        examples = _DiskBackedExamples(file)
        for texts, labels in batches:
            batch_features = (
                features
                for part in slices(texts)
                for features in text_features(part, settings.patterns)
            )
            for features, label in zip(batch_features, labels, strict=True):
                examples.append(features, label)
        release_memory()
        return _fit_ftrl(examples, settings)


def _fit_ftrl(
    examples: _DiskBackedExamples, settings: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    # Gradient magnitudes are below 1, so a feature seen at most l1 times cannot get a non-zero weight.
    vocabulary = _frequent_features(int(settings.l1 / settings.epochs), examples)
    for i, (features, _) in enumerate(examples):
        indices = np.searchsorted(vocabulary, features)
        in_bounds = indices < len(vocabulary)
        examples.shrink(
            i,
            indices[in_bounds][
                vocabulary[indices[in_bounds]] == features[in_bounds]
            ].astype(np.uint32),
        )

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-settings.l1, settings.l1) - z) / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    z_state = np.zeros(len(vocabulary))
    sqrt_n_state = np.zeros(len(vocabulary))

    def train_step(indices: np.ndarray, label: float) -> None:
        z = z_state[indices]
        sqrt_n = sqrt_n_state[indices]
        weights = compute_weights(z, sqrt_n)
        gradient = sigmoid(weights.sum()) - label
        sqrt_n_state[indices] = new_sqrt_n = np.sqrt(
            sqrt_n * sqrt_n + gradient * gradient
        )
        z_state[indices] = (
            z + gradient - (new_sqrt_n - sqrt_n) / settings.alpha * weights
        )

    def iter_steps() -> Iterator[tuple[np.ndarray, float]]:
        return (
            (indices.astype(np.intp), label)
            for _ in range(settings.epochs)
            for indices, label in examples
        )

    for indices, label in iter_steps():
        train_step(indices, label)
    if settings.dropout:
        rng = np.random.default_rng(len(examples))
        keep_prob = np.where(
            vocabulary == _CONSTANT,
            1,
            (compute_weights(z_state, sqrt_n_state) != 0) * (1 - settings.dropout),
        )
        for indices, label in iter_steps():
            train_step(indices[rng.random(len(indices)) < keep_prob[indices]], label)
    weights = compute_weights(z_state, sqrt_n_state)
    return vocabulary[weights != 0].astype(np.int64), weights[weights != 0]


def text_features(texts: pa.Array, patterns: Patterns) -> list[np.ndarray]:
    """Return the distinct feature hashes of each UTF-8 text in ascending order."""
    keys = _distinct(
        np.concatenate(
            [
                (rows << 32) | hashes
                for rows, hashes in _iter_feature_hashes(texts, patterns)
            ]
        )
    )
    return np.split(
        keys.astype(np.uint32), np.searchsorted(keys, np.arange(1, len(texts)) << 32)
    )


def _iter_feature_hashes(
    texts: pa.Array, patterns: Patterns
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all features. Trailing words carry over so that patterns can span chunks."""
    yield np.arange(len(texts)), np.full(len(texts), _CONSTANT)
    overlap = 1 + max(pattern[-1] for pattern in patterns)
    rows = np.empty(0, np.int64)
    digests = np.empty(0, np.uint64)
    for chunk in iter_chunks(texts):
        points, offsets = code_points(chunk.texts)
        words = find_runs(translate(points, fold_letter), offsets)
        rows = np.append(rows[-overlap:], chunk.row + words.row)
        digests = np.append(digests[-overlap:], words.digest)
        for pattern in patterns:
            count = max(len(rows) - pattern[-1], 0)
            hashes = np.zeros(count, np.uint64)
            for position in pattern:
                hashes += digests[position:][:count] * np.uint64(
                    pow(_PATTERN_MULTIPLIER, position, 1 << 64)
                )
            same_row = rows[:count] == rows[pattern[-1] :]
            yield rows[:count][same_row], (hashes >> 32).view(np.int64)[same_row]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _frequent_features(
    count_threshold: int, examples: _DiskBackedExamples
) -> np.ndarray:
    def find_in_range(low: int, high: int) -> np.ndarray:
        min_hash = np.uint32(low)
        max_hash = np.uint32(high - 1)
        buffer = bytearray()
        for hashes, _ in examples:
            buffer += hashes[
                hashes.searchsorted(min_hash) : hashes.searchsorted(
                    max_hash, side="right"
                )
            ].tobytes()
        features = np.frombuffer(buffer, np.uint32)
        features.sort()
        shifted = features[count_threshold:]
        is_frequent = shifted == features[: len(shifted)]
        is_frequent[:-1] &= shifted[:-1] != shifted[1:]
        return shifted[is_frequent]

    num_ranges = 1 + sum(len(hashes) for hashes, _ in examples) // FEATURES_AT_ONCE
    return np.concatenate(
        [
            find_in_range(*bounds)
            for bounds in pairwise(
                (i << 32) // num_ranges for i in range(num_ranges + 1)
            )
        ]
    )
