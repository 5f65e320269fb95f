"""Test per-source target allocation and Pareto sampling against textbook reference implementations."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountwatch.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from accountwatch.llm.queries import source_mix
from accountwatch.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import collect_records

UNIFORM_DRAW_SQL = "(shiftrightunsigned(xxhash64(xxhash64(42, doc_id, xxhash64(text)), attempt), 12) + 0.5D) / pow(2, 52)"


def allocate_with_caps(total, weights, caps):
    """Allocate the total in proportion to the weights, redistributing any excess until no cap is exceeded."""
    capped = np.zeros(len(weights), bool)
    while not capped.all():
        allocations = np.where(
            capped,
            caps,
            (total - caps[capped].sum()) * weights / weights[~capped].sum(),
        )
        if (allocations <= caps).all():
            return allocations
        capped |= allocations > caps
    return caps


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(7)
    sources = rng.choices(
        ["B", "a", "b", "z", "é", "\uffff", "😀", None], [3, 8, 6, 1, 2, 3, 1, 2], k=900
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1) + 1), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows).withColumn(
        "u", F.expr(f"transform(sequence(1, 8), attempt -> {UNIFORM_DRAW_SQL})")
    )


@pytest.mark.parametrize("size_bias", [0, 1])
def test_copies_per_source_match_reference_pareto_sampling(documents, size_bias):
    mixed_df = mix_sources(
        documents, cyclic_weights(documents, (5, 2, 1)), 1.5, size_bias=size_bias
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(mixed_df)
    )
    by_source = defaultdict(list)
    for row in collect_records(mixed_df):
        by_source[row["source"]].append(row)
    groups = [
        by_source[source]
        for source in sorted(by_source, key=lambda name: (name is None, name))
    ]
    totals = np.array(
        [sum(len(row["text"].split()) for row in rows) for rows in groups]
    )
    targets = allocate_with_caps(
        1.5 * totals.sum(), np.resize([5, 2, 1], len(groups)), 2 * totals
    )
    assert 0 < sum(targets == 2 * totals) < len(groups)

    for rows, total, target in zip(groups, totals, targets, strict=True):
        size, u, copies = (
            np.array([row[name] for row in rows]) for name in ("size", "u", "copies")
        )
        full_copies = target // total
        inclusion_prob = (
            allocate_with_caps(
                target - full_copies * total, size ** (1.0 + size_bias), size
            )
            / size
        )
        candidates = np.flatnonzero((inclusion_prob > 0) & (inclusion_prob < 1))
        ranks = (
            (u / (1 - u))[candidates].T
            * (1 - inclusion_prob[candidates])
            / inclusion_prob[candidates]
        )
        samples = candidates[
            np.argsort(ranks)[:, : round(inclusion_prob[candidates].sum())]
        ]
        expected = full_copies + (inclusion_prob == 1)
        expected[
            min(
                samples,
                key=lambda sample: abs(expected @ size + size[sample].sum() - target),
            )
        ] += 1
        assert copies.tolist() == expected.tolist()
        assert all(
            row["target"] == pytest.approx(target) and row["source_size"] == total
            for row in rows
        )


def test_mix_is_independent_of_partitioning_and_lookup_strategy(
    documents, monkeypatch, configured
):
    def collect_mix(df):
        return collect_records(
            mix_sources(df, cyclic_weights(df, (5, 2, 1)), 1.5), "doc_id"
        )

    expected = collect_mix(documents)
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 2)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_mix(documents.repartition(7)) == expected


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (6, "no weight", "unlisted"),
        (7, "zero", "zero"),
        (8, "", "blank"),
        (9, "w " * 500_000, "long"),
    ]
    rows += [(None, "no id", None)] * 2
    weights = spark.sql(
        "FROM VALUES (null, 1), (null, 2), ('zero', 0), ('blank', 1), ('long', 1) AS t(source, weight)"
    )
    mixed_df = mix_sources(
        with_clashing_columns(make_documents_df(spark, rows), "size", "weight"),
        weights,
        volume=9,
    )
    results = collect_records(mixed_df, "doc_id")
    assert [row["size"] for row in results] == [
        0,
        0,
        0,
        1,
        6,
        1,
        2,
        1,
        0,
        500_000,
        2,
        2,
    ]
    assert [row["copies"] for row in results] == [2, 2, 2, 2, 2, 2, 0, 0, 0, 2, 2, 2]
    assert repeat_copies(mixed_df).count() == 18
    assert_clashing_columns_preserved(results)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert mix_sources(empty_df, cyclic_weights(empty_df, (1,))).collect() == []


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, medium_tables):
    mix = source_mix(spark, medium_tables).toPandas()
    sources = mix.groupby(["source_size", "target"], as_index=False).agg(
        taken=("taken", "sum"), most=("size", "max")
    )
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= sources["most"] / 2).all()
    assert (mix["taken"] <= 2 * mix["size"]).all()
