"""Tests for scoring with tree ensembles whose nodes are packed into integers."""

import pickle
import random
from math import inf, nan

import pyarrow as pa
import pytest
from pyspark import SparkContext

from accountwatch.models import trees
from accountwatch.models.model import Term
from accountwatch.models.trees import LEAF, tree_sums

TERMS = (
    Term(1, "monthly_spend", "", 4.0, 1.0, 2.0),
    Term(4, "product_usage_score", "", -3.0, 0.0, 1.0),
    Term(9, "region", "north", 1.0, 0.0, 1.0),
)
FEATURES = [term.feature for term in TERMS]
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "term_no",
    "cut",
    "left_node",
    "right_node",
    "leaf_value",
)


def generate_random_tree(rng, tree_no, thresholds, depth, node_no=0):
    """Return a random tree's nodes keyed by node number. Numbering has gaps because some branches end early."""
    if not depth or node_no and rng.random() < 0.1:
        return {node_no: (tree_no, node_no, LEAF, 0.0, LEAF, LEAF, rng.random())}
    children = (2 * node_no + 2, 2 * node_no + 1)
    left, right = (
        generate_random_tree(rng, tree_no, thresholds, depth - 1, child)
        for child in children
    )
    return (
        left
        | {
            node_no: (
                tree_no,
                node_no,
                rng.choice(TERMS).term_no,
                rng.choice(thresholds),
                *children,
                0.0,
            )
        }
        | right
    )


def ensemble_to_table(ensemble):
    return pa.Table.from_pylist(
        [
            dict(zip(NODE_COLUMNS, node, strict=True))
            for tree in ensemble
            for node in tree.values()
        ]
    )


def traverse_tree(tree, row):
    scaled_values = {}
    for term in TERMS:
        x = row[term.feature]
        x = term.fill if x is None else x == term.category if term.is_indicator else x
        scaled_values[term.term_no] = (x - term.center) / term.scale
    _, _, term_no, threshold, left, right, leaf_value = tree[0]
    while term_no != LEAF:
        _, _, term_no, threshold, left, right, leaf_value = tree[
            right if scaled_values[term_no] > threshold else left
        ]
    return leaf_value


@pytest.mark.parametrize("depths", [(0,), (1, 0, 3), (12, 5)])
def test_tree_sums_match_reference_traversal_including_at_thresholds(
    spark, monkeypatch, depths
):
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 70)
    rng = random.Random(5)
    values = [n / 4 for n in range(-600, 600)] + [
        nan,
        inf,
        -inf,
        -0.0,
        0.0,
        0.5,
        1.0,
    ] * 60
    ensemble = [
        generate_random_tree(rng, tree_no, values, depth)
        for tree_no, depth in enumerate(depths)
    ]
    rows = [
        (*rng.choices(values + [None] * 99, k=2), rng.choice(["north", "south", None]))
        for _ in range(1000)
    ]
    accounts_df = spark.createDataFrame(
        rows, "monthly_spend double, product_usage_score double, region string"
    )

    actual_rows = accounts_df.select(
        tree_sums(spark, ensemble_to_table(ensemble), TERMS, FEATURES)
    ).collect()
    for row, (sums,) in zip(rows, actual_rows, strict=True):
        record = dict(zip(FEATURES, row, strict=True))
        variants = [record, *(record | {name: None} for name in FEATURES)]
        assert sums == pytest.approx(
            [
                sum(traverse_tree(tree, variant) for tree in ensemble)
                for variant in variants
            ],
            abs=1e-12,
        )


def test_deep_forest_broadcast_is_under_17_bytes_per_node(spark, monkeypatch):
    rng, broadcast_sizes = random.Random(5), []
    nodes = ensemble_to_table(
        [
            generate_random_tree(rng, tree_no, [n / 4 for n in range(31)], 14)
            for tree_no in range(3)
        ]
    )
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda _, value: broadcast_sizes.append(len(pickle.dumps(value))),
    )
    tree_sums(spark, nodes, TERMS)
    assert 0 < sum(broadcast_sizes) < 17 * len(nodes)
