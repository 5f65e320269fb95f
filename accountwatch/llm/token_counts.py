"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts with one symbol per byte and each merge removes one symbol, so its token count is the initial symbol
count minus the merge count. The tokenizer handles normalisation and pre-tokenization; this module applies the merges.
"""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from accountwatch.llm.texts import map_texts, share

# Limit the tokenizer file size because the merge table is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20

# Limit each Python worker's cache of per-word token counts to about 100 MB.
MAX_REMEMBERED_WORDS = 1 << 20
MAX_REMEMBERED_BYTES = 32

# Large slices are more efficient because each distinct word is looked up once per slice.
_SLICE_BYTES = 8 << 20

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(
    documents: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without added special tokens, truncation or padding.

    ``tokenizer_file`` is a byte-level BPE definition for the ``tokenizers`` library. It is read on the driver only,
    from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable. A special token that appears in
    the text counts as one token.

    Null and empty texts have zero tokens. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. A word of n bytes takes O(n log n) time. An existing ``n_tokens`` column is overwritten.
    """
    path = Path(
        os.environ.get("TOKENIZER_DIR", "") if tokenizer_dir is None else tokenizer_dir,
        tokenizer_file,
    )
    get_counter = share(documents.sparkSession, TokenCounter.load(path))
    return documents.withColumn(
        "n_tokens",
        map_texts(lambda texts: get_counter().count(texts), "bigint", _SLICE_BYTES),
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. The heap uses lazy deletion: a pair
    invalidated by an earlier merge is skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The sentinel node follows the last symbol and, at index -1, also precedes the first.
    nodes = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(nodes)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if (rank := get_rank((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


@dataclass(frozen=True)
class TokenCounter:
    """The tokenizer state needed to count tokens. Stores merge ranks but no token IDs."""

    normalizer: Normalizer | None
    splitter: PreTokenizer
    special_tokens: re.Pattern[str]
    word_end: str
    ranks: dict[tuple[str, str], int]
    remembered: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: Path) -> Self:
        """Load a tokenizer definition, rejecting options that would produce incorrect counts."""
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"A tokenizer may have at most {MAX_TOKENIZER_BYTES} bytes: {path}"
            )
        tokenizer = Tokenizer.from_file(str(path))
        definition = json.loads(tokenizer.to_str())
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(re.search(r"\s", token["content"]) for token in added_tokens)
            or any(
                token["normalized"] and definition["normalizer"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"Only plain byte-level BPE tokenizers are supported: {path}"
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        special_tokens = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        word_suffix = model["end_of_word_suffix"] or ""
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            special_tokens,
            word_suffix,
            ranks,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each UTF-8 text."""
        if self._words(" \t\n\v\f\r"):
            return pa.array(
                [self._count_text(text, remember=True) for text in texts.to_pylist()],
                pa.int64(),
            )
        # This tokenizer drops whitespace, so each distinct whitespace-delimited chunk can be counted once, on its own.
        chunks = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        encoded = chunks.flatten().view(pa.large_binary()).dictionary_encode()
        get_cached = self.remembered.get
        distinct_chunks = encoded.dictionary.to_pylist()
        counts = [
            get_cached(chunk) or self._remember(chunk, self._count_text(chunk))
            for chunk in distinct_chunks
        ]
        prefix_sums = np.cumulative_sum(
            np.array(counts, np.int64)[encoded.indices.to_numpy()], include_initial=True
        )
        return pa.array(np.diff(prefix_sums[chunks.offsets.to_numpy()]))

    def _count_text(self, text: bytes, remember: bool = False) -> int:
        segments = self.special_tokens.split(text.decode(errors="replace"))
        count_word = self._recall_word if remember else self._count_word
        return (
            len(segments)
            - 1
            + sum(
                [
                    count_word(word)
                    for segment in segments
                    for word, _ in self._words(segment)
                ]
            )
        )

    def _words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.splitter.pre_tokenize_str(
            text if self.normalizer is None else self.normalizer.normalize_str(text)
        )

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.word_end
        return len(symbols) - count_merges(symbols, self.ranks)

    def _recall_word(self, word: str) -> int:
        key = word.encode()
        return self.remembered.get(key) or self._remember(key, self._count_word(word))

    def _remember(self, key: bytes, count: int) -> int:
        if len(self.remembered) >= MAX_REMEMBERED_WORDS:
            self.remembered.clear()
        if len(key) <= MAX_REMEMBERED_BYTES:
            self.remembered[key] = count
        return count
