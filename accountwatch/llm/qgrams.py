"""Approximate passage matching: a q-gram filter on diagonal bands, followed by banded alignment.

A passage of m characters has m - q + 1 q-grams, and an edit changes at most q of them. So a match with k edits shares
at least m + 1 - q(k + 1) q-grams with it, all on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen,
Stoye and Myers, 2006). Bands with fewer hits are pruned without false negatives. In the remaining bands, seed hits
are extended in both directions, so a match may start and end anywhere in an item.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from accountwatch.llm.texts import (
    TextChunk,
    code_points,
    fold_letter,
    iter_chunks,
    offsets_to_row_indices,
    translate,
)

HITS_AT_ONCE = 1 << 20
SEEDS_AT_ONCE = 1 << 11

_OUTSIDE = 0xFFFFFFFF
_MULTIPLIER = np.uint32(0x9E3779B1)
_CELL_BITS = 36
_STEPS_AT_ONCE = 12

# A reported span includes an extra edit only if that extends it by more than this many characters.
_EDIT_COST = 3


class MatchingConfig(NamedTuple):
    """Match criteria. Lengths are in characters of normalised text (case-folded, one space between words).

    A passage is any substring of an item from ``passage_length`` to just under twice that length. A passage of m
    characters allows up to ``error_rate`` times m edits, but fewer than m / q, so at least one q-gram stays intact.
    A longer quotation within the error rate always contains a passage that is also within it. A shorter item is a
    single passage. Items below ``min_length`` or ``q`` occur in text by chance, so they must equal whole lines.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_length: int = 70
    min_length: int = 20

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(int(self.error_rate * length + 1e-9), length // self.q - 1)

    def passage_lengths(self, length: int) -> range:
        """Return the valid passage lengths for an item of this length."""
        if length < max(self.min_length, self.q):
            return range(0)
        return range(
            min(length, self.passage_length), min(length + 1, 2 * self.passage_length)
        )

    def hits_needed(self, length: int) -> int:
        """Return the minimum number of q-grams that a match shares with an item of this length."""
        return min(
            size + 1 - self.q * (self.budget(size) + 1)
            for size in self.passage_lengths(length)
        )


class Match(NamedTuple):
    """A text span that matches passages of an item, with the minimum edit distance among those passages."""

    item_id: int
    start: int
    end: int
    edits: int


@dataclass(frozen=True)
class PassageIndex:
    """Deduplicated, zero-terminated items in one array, with a hash index from q-grams to their positions.

    Items too short to have passages are stored in ``short_items``, which maps their symbols to their ids.
    """

    q: int
    passage_length: int
    short_length: int
    budgets: np.ndarray
    items: list[list[int]]
    short_items: dict[bytes, list[int]]
    indexed_rows: int
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    needed: np.ndarray
    slot_shift: int
    occupied: np.ndarray
    slot_starts: np.ndarray
    gram_hash: np.ndarray
    gram_item: np.ndarray
    gram_offset: np.ndarray

    @classmethod
    def build(
        cls, item_ids: Sequence[int], texts: pa.Array, config: MatchingConfig
    ) -> Self | None:
        """Build an index of UTF-8 items, or return None if no item contains a letter or digit."""
        symbols, bounds, _ = normalise_texts(texts)
        ids_by_text: dict[bytes, set[int]] = defaultdict(set)
        ids_by_short_text: dict[bytes, set[int]] = defaultdict(set)
        for item_id, (start, end) in zip(item_ids, pairwise(bounds), strict=True):
            if config.passage_lengths(end - start - 1):
                ids_by_text[symbols[start:end].tobytes()].add(item_id)
            elif start < end:
                ids_by_short_text[symbols[start:end].tobytes()].add(item_id)
        if not ids_by_text and not ids_by_short_text:
            return None

        symbols = np.frombuffer(b"".join(ids_by_text), np.uint32)
        lengths = np.array(
            [len(text) // symbols.itemsize - 1 for text in ids_by_text], np.int64
        )
        starts = np.cumulative_sum(lengths + 1, include_initial=True)
        item = np.repeat(np.arange(len(ids_by_text), dtype=np.int32), lengths + 1)
        offset = (np.arange(len(symbols)) - starts[item]).astype(np.int32)
        positions = np.flatnonzero(offset + config.q <= lengths[item])
        hashes = _gram_hashes(symbols, config.q)[positions]
        order = np.argsort(hashes, kind="stable")
        slot_bits = min(24, (8 * len(hashes)).bit_length())
        counts = np.bincount(hashes >> (32 - slot_bits), minlength=1 << slot_bits)
        min_hits = {
            length: config.hits_needed(length) for length in set(lengths.tolist())
        }
        return cls(
            q=config.q,
            passage_length=config.passage_length,
            short_length=max(config.min_length, config.q),
            budgets=np.array(
                [config.budget(length) for length in range(2 * config.passage_length)]
            ),
            items=[sorted(ids) for ids in ids_by_text.values()],
            short_items={text: sorted(ids) for text, ids in ids_by_short_text.items()},
            indexed_rows=int(np.count_nonzero(np.diff(bounds))),
            symbols=symbols,
            starts=starts,
            lengths=lengths,
            needed=np.array([min_hits[length] for length in lengths.tolist()]),
            slot_shift=32 - slot_bits,
            occupied=counts > 0,
            slot_starts=np.cumulative_sum(counts, dtype=np.int32, include_initial=True),
            gram_hash=hashes[order],
            gram_item=item[positions[order]],
            gram_offset=offset[positions[order]],
        )

    def search(self, texts: pa.Array) -> list[list[Match]]:
        """Return each UTF-8 text's matches as original character offsets, merging overlaps for the same item."""
        spans = set()
        for (
            first_row,
            owned,
            symbols,
            bounds,
            origin,
            lines,
        ) in self._overlapping_pieces(texts):
            matches = chain(
                self._quoted(symbols, bounds, owned),
                self._equal_lines(symbols, bounds, owned, lines),
            )
            for row, item_ids, start, end, edits in matches:
                span = (int(origin[start]), int(origin[end - 1]) + 1, edits)
                spans.update((first_row + row, item_id, *span) for item_id in item_ids)

        merged: list[list[Match]] = [[] for _ in range(len(texts))]
        for row, item_id, start, end, edits in sorted(spans):
            last = merged[row][-1] if merged[row] else None
            if last and last.item_id == item_id and start <= last.end:
                merged[row][-1] = last._replace(
                    end=max(last.end, end), edits=min(last.edits, edits)
                )
            else:
                merged[row].append(Match(item_id, start, end, edits))
        return merged

    @property
    def _cell_width(self) -> int:
        """Number of diagonals per cell, chosen so that any match spans at most two adjacent cells."""
        return max(1, int(self.budgets.max()))

    @property
    def _longest_match(self) -> int:
        return max(len(self.budgets) + self._cell_width, self.short_length + 1)

    def _overlapping_pieces(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, range, *tuple[np.ndarray, ...]]]:
        """Yield each chunk's first row, owned position range, ``normalise_texts`` output and line start positions.

        Chunks of the same text overlap. Each position is owned by one chunk, with room for a full match on either side.
        """
        prev_symbols = prev_origin = prev_lines = None
        margin = self._longest_match
        for chunk, next_chunk in pairwise(chain(iter_chunks(texts), [None])):
            symbols, bounds, origin = normalise_texts(chunk.texts)
            lines, start = (
                _line_numbers(chunk, bounds, origin)
                if self.short_items
                else np.empty(0, int)
            ), 0
            if chunk.start:
                lines = np.append(prev_lines, lines)
                symbols, origin = np.append(prev_symbols, symbols), np.append(
                    prev_origin, chunk.start + origin
                )
                bounds = np.array([0, len(symbols)])
                start = len(prev_symbols) - margin
            end = (
                len(symbols) - margin
                if next_chunk and next_chunk.start
                else len(symbols)
            )
            yield chunk.row, range(start, end), symbols, bounds, origin, np.flatnonzero(
                np.diff(lines, prepend=-1)
            )
            prev_symbols, prev_origin, prev_lines = (
                values[-2 * margin :] for values in (symbols, origin, lines)
            )

    def _quoted(
        self, symbols: np.ndarray, bounds: np.ndarray, owned: range
    ) -> Iterator[tuple]:
        """Yield (row, item ids, start, end, edits) for each passage match."""
        if not self.items:
            return
        for seeds in self._seeds(symbols, bounds, owned):
            for row, item, *span in self._align(symbols, bounds, seeds).tolist():
                yield row, self.items[item], *span

    def _equal_lines(
        self, symbols: np.ndarray, bounds: np.ndarray, owned: range, lines: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (row, item ids, start, end, edits) for each run of one or more whole lines equal to a short item."""
        line_bounds = np.append(lines, len(symbols))
        for num_lines in range(1, min(len(line_bounds), self.short_length + 1)):
            starts = line_bounds[:-num_lines]
            ends = line_bounds[num_lines:]
            is_candidate = (
                (ends - starts <= self.short_length)
                & (starts >= owned.start)
                & (starts < owned.stop)
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            for row, start, end in np.column_stack(
                [offsets_to_row_indices(starts, bounds), starts, ends]
            ).tolist():
                if end <= bounds[row + 1] and (
                    item_ids := self.short_items.get(symbols[start:end].tobytes())
                ):
                    yield row, item_ids, start, end - 1, 0

    def _seeds(
        self, symbols: np.ndarray, bounds: np.ndarray, owned: range
    ) -> Iterator[np.ndarray]:
        """Yield batches of alignment seeds (row, position, item, offset) from two-cell bands with enough hits.

        Consecutive hits produce the same alignment, so a run is seeded at its start and then once per passage length.
        """
        for pos, gram in self._hits(symbols):
            item = self.gram_item[gram]
            offset = self.gram_offset[gram]
            keys = (item.astype(np.int64) << _CELL_BITS) | (
                (pos + len(self.symbols) - offset) // self._cell_width
            )
            cells, hit_counts = np.unique(keys, return_counts=True)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(cells) == 1)
            bands = np.append(-2, cells[hit_counts >= self.needed[cells >> _CELL_BITS]])
            in_band = np.flatnonzero(
                keys - bands[np.searchsorted(bands, keys, side="right") - 1] <= 1
            )

            pos = pos[in_band]
            item = item[in_band]
            offset = offset[in_band]
            row = offsets_to_row_indices(pos, bounds)
            starts_run = (pos == bounds[row]) | (
                symbols[pos - 1] != self.symbols[self.starts[item] + offset - 1]
            )
            valid = (
                (pos >= owned.start)
                & (pos < owned.stop)
                & (pos + self.q < bounds[row + 1])
            )
            seeds = np.stack([row, pos, item, offset])[
                :, valid & (starts_run | (offset % self.passage_length == 0))
            ]
            yield from (
                seeds[:, start : start + SEEDS_AT_ONCE]
                for start in range(0, seeds.shape[1], SEEDS_AT_ONCE)
            )

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and their matching indexed q-grams, in batches that overlap by the longest match."""
        hashes = _gram_hashes(symbols, self.q)
        slots = (hashes >> self.slot_shift).astype(np.intp)
        positions = np.flatnonzero(self.occupied.take(slots))
        starts = self.slot_starts[slots[positions]]
        counts = self.slot_starts[slots[positions] + 1] - starts
        offsets = np.cumulative_sum(counts, dtype=np.int64, include_initial=True)
        overlap = self._longest_match

        start = 0
        while start < len(positions):
            end = min(
                max(
                    np.searchsorted(offsets, offsets[start] + HITS_AT_ONCE),
                    start + overlap,
                ),
                len(positions),
            )
            part = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            pos = np.repeat(positions[part], counts[part])
            gram = np.repeat(starts[part] - offsets[part], counts[part]) + np.arange(
                offsets[start], offsets[part.stop]
            )
            matched = np.flatnonzero(self.gram_hash[gram] == hashes[pos])
            yield pos[matched], gram[matched]
            start = end

    def _align(
        self, symbols: np.ndarray, bounds: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Return (row, item, start, end, edits) for each seed that extends to a passage within its edit budget.

        Every split of the edits between the left and right extensions is evaluated.
        """
        row, pos, item, offset = seeds
        item_pos = self.starts[item] + offset
        text_remaining = bounds[row + 1] - 1 - pos
        item_left, text_left = self._extend(
            symbols, -1, pos - 1, pos - bounds[row], item_pos - 1, offset
        )
        item_right, text_right = self._extend(
            symbols, 1, pos, text_remaining, item_pos, self.lengths[item] - offset
        )

        min_length = np.minimum(self.lengths[item], self.passage_length)
        seed = np.flatnonzero(item_left[-1] + item_right[-1] >= min_length)
        left_edits, right_edits = np.indices((len(item_left), len(item_right))).reshape(
            2, -1, 1
        )
        length = item_left[left_edits, seed] + item_right[right_edits, seed]
        edits = left_edits + right_edits
        valid = (length >= min_length[seed]) & (
            edits <= self.budgets.take(length, mode="clip")
        )
        best = np.where(valid, length - _EDIT_COST * edits, -np.inf).argmax(axis=0)
        start = pos[seed] - text_left[left_edits[best, 0], seed]
        end = pos[seed] + text_right[right_edits[best, 0], seed]
        start = start + (symbols[start] == 0)
        end = end - (symbols[end - 1] == 0)
        min_edits = np.where(valid, edits, edits.max()).min(axis=0)
        return np.column_stack([row[seed], item[seed], start, end, min_edits])[
            valid.any(axis=0)
        ]

    def _extend(
        self,
        symbols: np.ndarray,
        direction: int,
        text_start: np.ndarray,
        text_remaining: np.ndarray,
        item_start: np.ndarray,
        item_remaining: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend seeds in one direction and return the longest aligned item and text lengths, by edit count and seed.

        The dynamic programming table has one row per diagonal in the band and stores edit counts times the band
        width. A seed is dropped once it reaches the end of its item or exceeds the largest edit budget.
        """
        max_edits = int(self.budgets.max())
        max_length = len(self.budgets) - 1
        width = 2 * max_edits + 1
        diagonals = np.arange(
            width, dtype=np.min_scalar_type(-width * (max_length + 2 * width))
        )[:, None]
        edit_unit = diagonals.dtype.type(width)
        active = np.arange(len(text_start))
        table = np.repeat(abs(diagonals - max_edits) * edit_unit, len(active), axis=1)
        item_lengths, text_lengths = np.zeros((2, max_edits + 1, len(active)), np.int64)

        for first_step in range(0, max_length, _STEPS_AT_ONCE):
            steps = np.arange(first_step, min(first_step + _STEPS_AT_ONCE, max_length))[
                :, None
            ]
            offsets = np.arange(
                first_step - max_edits, first_step + len(steps) + max_edits
            )[:, None]
            window = symbols.take(text_start[active] + direction * offsets, mode="clip")
            window[(offsets < 0) | (offsets >= text_remaining[active])] = _OUTSIDE
            min_costs = np.empty((len(steps), len(active)), table.dtype)
            for step, expected in enumerate(
                self.symbols.take(item_start[active] + direction * steps, mode="clip")
            ):
                deletion_costs = table[1:] + edit_unit
                table += edit_unit * (window[step : step + width] != expected)
                np.minimum(table[:-1], deletion_costs, out=table[:-1])
                for gap in (1 << bit for bit in range(max_edits.bit_length())):
                    np.minimum(
                        table[gap:], table[:-gap] + gap * edit_unit, out=table[gap:]
                    )
                min_costs[step] = (table + diagonals).min(axis=0)

            edits = np.where(
                steps < item_remaining[active], min_costs // edit_unit, max_edits + 1
            )
            step, seed = np.nonzero(
                (edits <= max_edits)
                & (np.diff(edits, axis=0, append=max_edits + 1) != 0)
            )
            furthest = edits[step, seed], active[seed]
            item_lengths[furthest] = first_step + step + 1
            text_lengths[furthest] = (
                first_step + step + 1 + min_costs[step, seed] % edit_unit - max_edits
            )
            active = active[edits[-1] <= max_edits]
            table = table.compress(edits[-1] <= max_edits, axis=1)
            if not len(active):
                break
        return np.maximum.accumulate(item_lengths), np.maximum.accumulate(text_lengths)


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold the texts and concatenate their words into one array, terminating each word with a 0.

    Also returns the text boundaries and each symbol's position in its original text.
    """
    codes, offsets = code_points(texts)
    folded = translate(codes, fold_letter)
    keep_mask = folded != 0
    keep_mask[1:] |= folded[:-1] != 0
    positions = np.flatnonzero(keep_mask)
    bounds = np.searchsorted(positions, offsets)
    return (
        folded.take(positions),
        bounds,
        positions - np.repeat(offsets[:-1], np.diff(bounds)),
    )


def _line_numbers(
    chunk: TextChunk, bounds: np.ndarray, origin: np.ndarray
) -> np.ndarray:
    """Return the line number of each normalised symbol in the chunk. Numbering continues across texts."""
    codes, offsets = code_points(chunk.texts)
    positions = origin + np.repeat(offsets[:-1], np.diff(bounds))
    return chunk.line + np.searchsorted(np.flatnonzero(codes == ord("\n")), positions)


def _gram_hashes(symbols: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(symbols) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes
