"""Test that chunking long texts bounds memory usage without changing results. All texts are synthetic."""

import random
import tracemalloc

import numpy as np
import pytest

from accountwatch.llm import texts
from accountwatch.llm.qgrams import MatchingConfig, PassageIndex
from accountwatch.llm.quality import text_statistics
from accountwatch.llm.toxicity import FtrlConfig, ToxicityModel, text_features
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, to_utf8_array

BENCHMARK_ITEMS = [generate_text(random.Random(words), words) for words in (12, 20, 60)]


@pytest.fixture(scope="module")
def index():
    return PassageIndex.build(
        range(len(BENCHMARK_ITEMS)), to_utf8_array(BENCHMARK_ITEMS), MatchingConfig()
    )


@pytest.mark.parametrize("piece_bytes", [1, 40, 300])
def test_chunking_preserves_features_statistics_and_matches(
    monkeypatch, index, piece_bytes
):
    rng = random.Random(3)
    contaminated = [
        f"{generate_text(rng, 30)}.\n\n東京 {item}\n{generate_text(rng, 9)}\n" * 2
        for item in BENCHMARK_ITEMS
    ]
    corpus = to_utf8_array(
        text or ""
        for text in [
            contaminated[0],
            *EDGE_CASE_TEXTS,
            *contaminated[1:],
            BENCHMARK_ITEMS[1].replace(" ", " - \n "),
        ]
    )

    def compute_results():
        features = [
            feature_ids.tolist()
            for feature_ids in text_features(corpus, FtrlConfig().patterns)
        ]
        return features, text_statistics(corpus).tolist(), index.search(corpus)

    expected = compute_results()
    assert sum(map(len, expected[2])) == 7
    monkeypatch.setattr(texts, "PIECE_BYTES", piece_bytes)
    assert any(chunk.start for chunk in texts.iter_chunks(corpus, b"\n"))
    assert compute_results() == expected


def test_peak_memory_is_a_small_multiple_of_text_size(monkeypatch, index):
    monkeypatch.setattr(texts, "PIECE_BYTES", 20_000)
    long_text = to_utf8_array([(generate_text(random.Random(1), 200) + "\n") * 1500])
    model = ToxicityModel(FtrlConfig().patterns, np.array([0]), np.array([-1.0]))
    for func, max_ratio in (
        (model.probability, 2),
        (index.search, 2),
        (text_statistics, 15),
    ):
        tracemalloc.start()
        func(long_text)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < max_ratio * long_text.nbytes
