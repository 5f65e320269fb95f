"""Tree ensemble inference.

A forest can have millions of nodes and arbitrarily deep trees, which is too large for one generated expression.
Instead, the nodes are broadcast as arrays, and each Arrow batch traverses a tree one vectorised level at a time.

Each term value is replaced by its rank among that term's split thresholds. Each node is bit-packed into one integer
holding, from high to low bits: twice the node index, the complement of its threshold's rank, and its term index.
Adding a row's rank to the complement carries into the node index field if and only if the value exceeds the
threshold. Each level therefore takes two lookups, in arrays that fit in the CPU cache.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from accountwatch.models.model import NODE_ORDER, Term

LEAF = -1

# Chunk size, chosen so that a chunk's ranks stay in the CPU cache while all trees are traversed.
_ROWS_AT_ONCE = 10_000


def tree_count(nodes: pa.Table) -> int:
    """Return the number of trees in the ensemble."""
    return len(nodes["tree_no"].unique())


def tree_sums(
    spark: SparkSession,
    nodes: pa.Table,
    terms: Sequence[Term],
    blanked: Sequence[str] = (),
) -> Column:
    """Return an array of leaf value sums: for the original row, then with each ``blanked`` feature treated as missing.

    Requires the columns from ``add_features``. A row goes to a node's left child if its value for the node's
    term is at most ``cut``, and to the right child otherwise.
    """
    split_terms = set(nodes["term_no"].unique().to_pylist())
    terms = [term for term in terms if term.term_no in split_terms] or terms[:1]
    features = list(dict.fromkeys(term.feature for term in terms))
    term_specs = [
        (
            features.index(term.feature),
            term.category if term.is_indicator else None,
            term.fill,
            term.center,
            term.scale,
        )
        for term in terms
    ]
    scaled_fills = [(term.fill - term.center) / term.scale for term in terms]
    variants = [
        [],
        *(
            [term_idx for term_idx, term in enumerate(terms) if term.feature == name]
            for name in blanked
        ),
    ]
    broadcast_ensemble = spark.sparkContext.broadcast(_as_arrays(nodes, terms))

    # The UDF takes untransformed features so that multiple models share one Arrow transfer. It does not reference
    # this package, so executors only need NumPy and Arrow.
    @F.arrow_udf("array<double>")
    def sum_leaf_values(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        thresholds, term_bits, rank_bits, trees = broadcast_ensemble.value
        low_bits = term_bits + rank_bits
        term_mask = (1 << term_bits) - 1

        def encode_ranks(term_idx: int, values: np.ndarray | float) -> np.ndarray:
            return (
                np.where(
                    np.isnan(values), 0, np.searchsorted(thresholds[term_idx], values)
                )
                << term_bits
            )

        ranks = np.empty(
            (len(term_specs), num_rows), dtype=np.min_scalar_type(-(1 << low_bits))
        )
        for term_idx, (feature_idx, category, fill, center, scale) in enumerate(
            term_specs
        ):
            x = (
                columns[feature_idx]
                if category is None
                else pc.equal(columns[feature_idx], category)
            )
            ranks[term_idx] = encode_ranks(
                term_idx,
                (x.cast(pa.float64(), safe=False).fill_null(fill).to_numpy() - center)
                / scale,
            )

        totals = np.zeros((len(variants), num_rows))
        for start in range(0, num_rows, _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            for total, imputed_terms in zip(totals[:, chunk], variants, strict=True):
                chunk_ranks = ranks[:, chunk].copy()
                row_indices = np.arange(len(total))
                for term_idx in imputed_terms:
                    chunk_ranks[term_idx] = encode_ranks(
                        term_idx, scaled_fills[term_idx]
                    )
                for root, depth, children, leaf_values in trees:
                    node = root
                    packed_children = children.astype(np.int64)
                    for _ in range(depth):
                        x = chunk_ranks.take(
                            (node & term_mask) * len(row_indices) + row_indices,
                            mode="wrap",
                        )
                        node = packed_children.take((node + x) >> low_bits, mode="wrap")
                    total += leaf_values.take(node >> (low_bits + 1), mode="wrap")
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * len(variants), totals.T.ravel()
        )

    return sum_leaf_values(*features)


def _as_arrays(
    nodes: pa.Table, terms: Sequence[Term]
) -> tuple[list[np.ndarray], int, int, list[tuple]]:
    """Return each term's split thresholds, the term index and rank bit widths, and the packed trees in order.

    Trees are packed one at a time to limit peak memory on large forests.
    """
    nodes, term_numbers = nodes.sort_by(NODE_ORDER), np.array(
        [term.term_no for term in terms]
    )
    split_terms, split_values = (
        column.to_numpy()
        for column in nodes.group_by(["term_no", "cut"]).aggregate([]).columns
    )
    thresholds = [
        np.unique(split_values[split_terms == term_no]) for term_no in term_numbers
    ]
    bit_widths = (len(terms) - 1).bit_length(), max(
        map(len, thresholds), default=0
    ).bit_length()
    sizes = nodes["tree_no"].value_counts().field("counts").to_numpy()
    if sum(bit_widths) + (2 * int(sizes.max(initial=0))).bit_length() > 63:
        raise ValueError(
            "The model has a tree with too many nodes for its number of terms and cuts"
        )
    trees = (
        nodes.slice(start, size)
        for start, size in zip(np.cumsum(sizes) - sizes, sizes, strict=True)
    )
    return (
        thresholds,
        *bit_widths,
        [_pack_tree(tree, term_numbers, thresholds, *bit_widths) for tree in trees],
    )


def _pack_tree(
    tree: pa.Table,
    term_numbers: np.ndarray,
    thresholds: Sequence[np.ndarray],
    term_bits: int,
    rank_bits: int,
) -> tuple:
    """Index the nodes consecutively and pack their children. Leaves point to themselves, so traversal stays there."""
    columns = {name: tree[name].to_numpy() for name in tree.column_names}
    is_internal = columns["term_no"] != LEAF

    children = np.repeat(
        np.arange(len(tree), dtype=np.min_scalar_type(len(tree))), 2
    ).reshape(-1, 2)
    for side, name in enumerate(("left_node", "right_node")):
        children[is_internal, side] = _find_indices(
            columns["node_no"], columns[name][is_internal], "node"
        )
    term_indices, ranks = np.zeros((2, len(tree)), dtype=np.int64)
    term_indices[is_internal] = _find_indices(
        term_numbers, columns["term_no"][is_internal], "term"
    )
    (root,) = level = _find_indices(columns["node_no"], np.array([0]), "root")

    depth = 0
    while len(level := level[is_internal[level]]):
        depth += 1
        if depth > len(tree):
            raise ValueError("The model's trees contain a cycle")
        level = np.unique(children[level])

    for term_idx in np.unique(term_indices[is_internal]):
        node_indices = np.flatnonzero(is_internal & (term_indices == term_idx))
        ranks[node_indices] = np.searchsorted(
            thresholds[term_idx], columns["cut"][node_indices]
        )
    rank_complements = (1 << rank_bits) - 1 - ranks
    packed = (
        2 * np.arange(len(tree)) << rank_bits | rank_complements
    ) << term_bits | term_indices
    return (
        packed[root],
        depth,
        packed.astype(np.min_scalar_type(packed[-1]))[children.ravel()],
        columns["leaf_value"],
    )


def _find_indices(
    sorted_values: np.ndarray, targets: np.ndarray, item_name: str
) -> np.ndarray:
    if not np.isin(targets, sorted_values).all():
        raise ValueError(
            f"The model's trees refer to a {item_name} that it does not have"
        )
    return np.searchsorted(sorted_values, targets)
