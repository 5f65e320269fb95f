"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node splits fingerprints by distance from its vantage point. Those beyond the split radius go to the outer child,
and those within the split radius plus the search radius (``reach``) go to the inner child. By the triangle inequality,
two fingerprints within the search radius share at least one child, so no comparisons across children are needed.

Distances over all 64 bits concentrate around 32, so a tree with a search radius of 4 would prune almost nothing.
Instead, the bits are partitioned across a few trees, each using only its own bits: fingerprints that differ in at most
4 bits differ in at most 1 of the first tree's 24, or 1 of the second's 24, or none of the last's 16.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple, Self

import numpy as np

LEAF_SIZE = 256

_VANTAGE_CANDIDATES = 6
_SPLIT_SAMPLE_SIZE = 512
# Maximum fraction of comparisons remaining after a split. In a dense cluster, weak splits enable better ones later.
_MAX_SPLIT_COST_RATIO = 0.97
_COMPARISONS_PER_BATCH = 1 << 20


class _Split(NamedTuple):
    mask: int
    vantage: int
    radius: int
    reach: int


class _Node(NamedTuple):
    """A tree node. The outer child's ID is ``inner_child + 1``, and ``split`` is None for a leaf."""

    number: int
    members: np.ndarray
    split: _Split | None = None
    inner_child: int = 0


@dataclass(frozen=True)
class ShardMap:
    """The top levels of the trees as arrays indexed by node ID. Leaves are shards, which overlap at the boundaries."""

    trees: int
    splits: np.ndarray
    inner_child: np.ndarray
    blocks: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, max_distance: int, per_shard: int) -> Self:
        """Split until each leaf has at most ``per_shard`` sample points, dividing unsplittable leaves into blocks."""
        nodes = sorted(
            _build_trees(sample, max_distance, per_shard), key=lambda node: node.number
        )
        return cls(
            trees=len(_search_radii(max_distance)),
            splits=np.array([node.split or (0, 0, 0, 0) for node in nodes], np.uint64),
            inner_child=np.array([node.inner_child for node in nodes]),
            blocks=np.array([max(1, len(node.members) // per_shard) for node in nodes]),
        )

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, shard ID) pairs. Any two points within the maximum distance share a shard."""
        point_ids, node_ids = np.divmod(np.arange(len(points) * self.trees), self.trees)
        while (is_internal := self.inner_child[node_ids] > 0).any():
            active_ids = point_ids[is_internal]
            child_ids = self.inner_child[node_ids[is_internal]]
            mask, vantage, radius, search_radius = self.splits[node_ids[is_internal]].T
            distance = np.bitwise_count((points[active_ids] ^ vantage) & mask)
            is_inner = distance <= radius + search_radius
            is_outer = distance > radius
            point_ids = np.concatenate(
                [point_ids[~is_internal], active_ids[is_inner], active_ids[is_outer]]
            )
            node_ids = np.concatenate(
                [node_ids[~is_internal], child_ids[is_inner], child_ids[is_outer] + 1]
            )

        # In a leaf with multiple blocks, each pair of blocks forms a shard.
        block_counts = self.blocks[node_ids]
        other_block = np.arange(block_counts.sum()) - np.repeat(
            np.cumsum(block_counts) - block_counts, block_counts
        )
        point_ids = np.repeat(point_ids, block_counts)
        node_ids = np.repeat(node_ids, block_counts)
        block = ((points[point_ids] * np.uint64(0x9E3779B97F4A7C15)) >> 33).astype(
            np.int64
        ) % self.blocks[node_ids]
        stride = self.blocks.max()
        return point_ids, (
            node_ids * stride + np.minimum(block, other_block)
        ) * stride + np.maximum(block, other_block)


def near_pairs(
    points: np.ndarray, max_distance: int, leaf_size: int = LEAF_SIZE
) -> Iterator[np.ndarray]:
    """Yield the indices of every pair within ``max_distance`` at least once, in bounded batches of shape (2, n)."""
    buffer, num_buffered = [], 0
    for members in (
        node.members
        for node in _build_trees(points, max_distance, leaf_size)
        if node.split is None
    ):
        leaf_points = points[members]
        step = max(1, _COMPARISONS_PER_BATCH // max(len(leaf_points), 1))
        for start in range(0, len(leaf_points), step):
            remaining = leaf_points[start:]
            matches = np.flatnonzero(
                np.bitwise_count(remaining[:step, None] ^ remaining) <= max_distance
            )
            pairs = np.stack(np.divmod(matches, len(remaining)))
            buffer.append(members[start + pairs[:, pairs[0] < pairs[1]]])
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= _COMPARISONS_PER_BATCH:
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _search_radii(max_distance: int) -> list[int]:
    """Return one search radius per tree. A pair that exceeds them all differs in more than ``max_distance`` bits."""
    num_ones, num_zeros = divmod(max_distance + 1, 2)
    return [1] * num_ones + [0] * num_zeros


def _build_trees(
    points: np.ndarray, max_distance: int, leaf_size: int
) -> Iterator[_Node]:
    """Yield the nodes of all trees in depth-first order. The roots have the lowest IDs."""
    rng = np.random.default_rng(len(points))
    varying_bits = int(np.bitwise_or.reduce(points ^ points[:1]))
    bits = [
        1 << int(bit) for bit in rng.permutation(64) if varying_bits >> int(bit) & 1
    ]
    search_radii = _search_radii(max_distance)
    masks = [0] * len(search_radii)
    round_robin_order = [
        tree
        for tree, search_radius in enumerate(search_radii)
        for _ in range(2 + search_radius)
    ]
    for bit, tree in zip(bits, cycle(round_robin_order), strict=False):
        masks[tree] |= bit

    stack = [
        (tree, np.arange(len(points)), masks[tree], radius)
        for tree, radius in enumerate(search_radii)
    ]
    next_id = len(stack)
    while stack:
        node_id, members, mask, search_radius = stack.pop()
        split = (
            _choose_split(points[members], mask, search_radius, rng)
            if len(members) > leaf_size
            else None
        )
        if split is None:
            yield _Node(node_id, members)
            continue
        yield _Node(node_id, members[:0], split, next_id)
        distance = np.bitwise_count(
            (points[members] ^ np.uint64(split.vantage)) & np.uint64(mask)
        )
        stack.append(
            (
                next_id,
                members[distance <= split.radius + search_radius],
                mask,
                search_radius,
            )
        )
        stack.append(
            (next_id + 1, members[distance > split.radius], mask, search_radius)
        )
        next_id += 2


def _choose_split(
    points: np.ndarray, mask: int, search_radius: int, rng: np.random.Generator
) -> _Split | None:
    """Return the sampled vantage point and radius that leave the fewest comparisons, or None if the gain is too low."""
    vantages = points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]
    sample = points[:: max(1, len(points) // _SPLIT_SAMPLE_SIZE)]
    bins = (
        np.bitwise_count((sample ^ vantages[:, None]) & np.uint64(mask))
        + 66 * np.arange(_VANTAGE_CANDIDATES)[:, None]
    )
    cdf = np.bincount(bins.ravel(), minlength=66 * _VANTAGE_CANDIDATES).reshape(
        -1, 66
    ).cumsum(axis=1) / len(sample)
    cost = cdf[:, search_radius : 64 + search_radius] ** 2 + (1 - cdf[:, :64]) ** 2
    best, radius = divmod(int(cost.argmin()), 64)
    return (
        _Split(mask, int(vantages[best]), radius, search_radius)
        if cost[best, radius] <= _MAX_SPLIT_COST_RATIO
        else None
    )
