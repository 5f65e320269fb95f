"""Test the quality and toxicity classifiers against reference implementations and end to end on holdout labels."""

import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from accountwatch.llm import queries, toxicity
from accountwatch.llm.boosting import BoostingConfig, fit_boosted_trees
from accountwatch.llm.learning import labelled_sample
from accountwatch.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from accountwatch.llm.toxicity import (
    FtrlConfig,
    ToxicityModel,
    fit_toxicity_model,
    learn_from_batches,
    learn_weights,
    score_toxicity,
    text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    to_utf8_array,
    with_clashing_columns,
)
from tests.support import compute_pairwise_auc, collect_records, sigmoid

CLASSIFIERS = {
    "quality": (fit_quality_model, score_quality),
    "toxic": (fit_toxicity_model, score_toxicity),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build synthetic texts and labels: every fifth is all-caps spam, every fourth has the fake insult "grumblewort"."""
    rng = random.Random(6)
    texts = [
        generate_text(rng, rng.randint(20, 120)) + " grumblewort" * (doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    texts = [
        text if doc_id % 5 else text.upper().replace(" ", "!! ")
        for doc_id, text in enumerate(texts)
    ]
    labels = spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 5 > 0) AS quality", "int(id % 4 = 0) AS toxic"
    )
    return make_documents_df(spark, enumerate(texts)), labels


def test_text_statistics_match_hand_computed_values():
    text = "Go go go go.\n\nA 1!\nA 1!"
    empty_stats, stats, _ = text_statistics(to_utf8_array(["", text, "go go"]))
    char_ratios = [count / 23 for count in (3, 5, 7, 3, 2, 1, 0, 2, 0)]
    per_word = [count / 8 for count in (15, 2, 3, 1, 1, 1)]
    per_line = [count / 3 for count in (20, 1, 1)]
    assert stats.tolist() == pytest.approx([*char_ratios, 23, 8, *per_word, *per_line])
    assert empty_stats.tolist() == [0] * len(STATISTICS)


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    x = np.random.default_rng(1).normal(size=(3000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > -0.3)).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000], BoostingConfig(trees=30, depth=3))
    scores = model.probability(x[2000:])
    assert np.mean((scores > 0.5) == y[2000:]) > 0.98

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaf_value[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + (1 if row[model.feature[tree, node]] <= model.cut[tree, node] else 2),
        )

    margins = [
        model.base + sum(traverse(row, tree) for tree in range(30))
        for row in x[2000:2050]
    ]
    assert scores[:50] == pytest.approx(sigmoid(np.array(margins)))


def test_text_features_are_distinct_and_independent_of_adjacent_texts():
    patterns = FtrlConfig().patterns
    first, empty, second, reordered = text_features(
        to_utf8_array(["a b c d a", "", "A, “b” C—d a!", "b a c d a"]), patterns
    )
    assert len(first) == 1 + 4 + 4 + 3 + 2
    assert (
        first.tolist()
        == second.tolist()
        == text_features(to_utf8_array(["a b c d a"]), patterns)[0].tolist()
    )
    assert first.tolist() != reordered.tolist()
    assert empty.tolist() == [0]


def test_learned_weights_match_reference_ftrl_update():
    rng = random.Random(9)
    labels = np.array([rng.random() < 0.3 for _ in range(80)], float)
    texts = to_utf8_array(
        generate_text(rng, 12) + " grumblewort" * int(label) for label in labels
    )
    config = FtrlConfig(alpha=0.5, l1=2.0, l2=0.3, epochs=2, dropout=0.0)
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - config.l1, 0), -z[i])
        return soft_thresholded / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for features, label in (
        list(zip(text_features(texts, config.patterns), labels, strict=True))
        * config.epochs
    ):
        gradient = sigmoid(sum(map(get_weight, features))) - label
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * get_weight(i)
            n[i] += gradient**2
    expected = {int(i): get_weight(i) for i in z if get_weight(i)}
    feature_ids, weights = learn_weights(texts, labels, config)
    assert dict(zip(feature_ids.tolist(), weights, strict=True)) == pytest.approx(
        expected
    )
    assert 0 < len(expected) < len(z) / 50


def test_insults_that_cooccur_in_training_are_detected_individually():
    rng = random.Random(2)
    insults = [f"grumble{letter}" for letter in "abcdefgh"]
    labels = np.arange(2000) % 4 == 0
    texts = to_utf8_array(
        " ".join([generate_text(rng, 20), *rng.sample(insults, 3 * int(label))])
        for label in labels
    )
    model = ToxicityModel(
        FtrlConfig().patterns, *learn_weights(texts, labels.astype(float), FtrlConfig())
    )
    assert (
        model.probability(to_utf8_array(insults)).min()
        > 0.7
        > model.probability(to_utf8_array([generate_text(rng, 20)])).max()
    )


def test_labelled_sample_is_bounded_deterministic_and_skips_invalid_labels(
    spark, corpus
):
    documents, labels = corpus
    sample_df = labelled_sample(documents, labels, "toxic", 50, seed=1)
    resampled_df = labelled_sample(
        documents.union(documents), labels.repartition(3), "toxic", 50, seed=1
    )
    assert sample_df.count() == 50
    assert collect_records(sample_df, "draw") == collect_records(resampled_df, "draw")
    dirty_labels = spark.sql(
        "FROM VALUES (1, 0), (1, 1), (2, null), (3, 7), (null, 1), (999, 1) AS t(doc_id, toxic)"
    )
    assert [
        row["label"]
        for row in collect_records(
            labelled_sample(documents, dirty_labels, "toxic", 50, seed=1)
        )
    ] == [1]


def test_long_nontoxic_texts_do_not_affect_recall_of_rare_insults(spark):
    # Each synthetic insult appears in only four labelled texts.
    rng = random.Random(7)
    insults = [f"grumble{i}" for i in range(30)]
    toxic_texts = [f"{generate_text(rng, 8)} {insult}" for insult in insults * 4]
    short_df = make_documents_df(
        spark, enumerate(toxic_texts + [generate_text(rng, 8) for _ in range(880)])
    )
    long_df = spark.range(1000, 1004).selectExpr(
        "id AS doc_id", "repeat('plain words ', 850000) AS text", "'' AS source"
    )
    labels = spark.range(1004).selectExpr(
        "id AS doc_id", f"int(id < {len(toxic_texts)}) AS toxic"
    )

    def count_detected(documents):
        return np.count_nonzero(
            fit_toxicity_model(documents, labels).probability(to_utf8_array(insults))
            >= 0.7
        )

    assert (
        count_detected(short_df.union(long_df))
        == count_detected(short_df)
        == len(insults)
    )


def test_batching_and_feature_chunking_do_not_affect_weights(monkeypatch):
    rng = random.Random(8)
    labels = (np.arange(200) % 4 == 0).astype(float)
    texts = to_utf8_array(
        generate_text(rng, 12) + " grumblewort" * int(label) for label in labels
    )
    expected = learn_weights(texts, labels, FtrlConfig())
    monkeypatch.setattr(toxicity, "FEATURES_AT_ONCE", 500)
    batches = (
        (texts[start : start + 7], labels[start : start + 7])
        for start in range(0, 200, 7)
    )
    assert np.array_equal(learn_from_batches(batches, FtrlConfig()), expected)


def test_detects_insult_at_end_of_long_text(spark, corpus):
    model = fit_toxicity_model(*corpus)
    assert len(model.features) < 100
    long_text = "plain words " * 200_000
    scores = collect_records(
        score_toxicity(
            make_documents_df(
                spark, enumerate([long_text, long_text + "Grumblewort!"])
            ),
            model,
        ),
        "doc_id",
    )
    assert scores[0]["score"] < 0.7 < scores[1]["score"]


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_unseen_and_edge_case_rows(spark, corpus, label):
    (documents, labels), (fit, score) = corpus, CLASSIFIERS[label]
    edge_case_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, 400),
            (900, "long. " * 400_000),
            (None, "x"),
            (None, "x"),
        ],
    )
    input_df = with_clashing_columns(
        documents.union(edge_case_df), "score", "label", label
    )
    scored = collect_records(score(input_df, fit(input_df, labels)), "doc_id")
    is_positive = {
        "quality": lambda doc_id: doc_id % 5 > 0,
        "toxic": lambda doc_id: doc_id % 4 == 0,
    }[label]
    assert [row["score"] > 0.5 for row in scored[300:400]] == [
        is_positive(doc_id) for doc_id in range(300, 400)
    ]
    assert len(scored) == 409
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert scored[400]["score"] == scored[401]["score"]
    assert scored[403]["score"] == scored[-1]["score"] == scored[-2]["score"]
    assert_clashing_columns_preserved(scored)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_empty_inputs_and_single_class_labels(spark, corpus, label):
    (documents, labels), (fit, score) = corpus, CLASSIFIERS[label]
    empty_df = make_documents_df(spark, [])
    untrained_model = fit(empty_df, labels)
    assert {
        row["score"] for row in collect_records(score(documents, untrained_model))
    } == {0.5}
    assert score(empty_df, untrained_model).collect() == []
    single_class_model = fit(documents, labels.where(f"{label} = 0"))
    assert (
        max(
            row["score"]
            for row in collect_records(score(documents, single_class_model))
        )
        <= 0.5
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "least_auc"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.75),
    ],
)
def test_predicts_holdout_labels_without_leakage(
    spark, medium_tables, tmp_path, query, label, folds, fold, threshold, least_auc
):
    scores = (
        query(spark, medium_tables).toPandas().sort_values("doc_id", ignore_index=True)
    )
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scores["doc_id"]
    ]
    assert (scores["predicted"] == (scores["score"] >= threshold)).all()
    labels = pd.read_parquet(f"{medium_tables}/labels.parquet")
    holdout = scores[scores["held_out"]].merge(labels)
    assert compute_pairwise_auc(holdout[label], holdout["score"]) > least_auc
    assert np.mean(holdout["predicted"] == holdout[label]) > 0.9

    labels.loc[labels["doc_id"].isin(holdout["doc_id"]), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(medium_tables, "documents.parquet").resolve()
    )
    assert (
        query(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )
