"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import collect_records


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the input tables and return their directory.

    Every tenth document below ID 300 contains the made-up toxic word "grumblewort".
    IDs from 300 onwards cover duplicates, benchmark contamination and edge cases.
    """
    tables_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(12)
    benchmark_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [
        generate_text(rng, rng.randint(30, 90)) + " grumblewort" * (doc_id % 10 == 0)
        for doc_id in range(300)
    ]
    texts += [
        texts[1],
        texts[2].replace(" ", "\n"),
        long_text,
        long_text + " more",
        f"{texts[3][:40]} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, ["books", "web", "web", None][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [*rows, rows[5]]), "score", "matches", "size", "copies"
    )
    documents_df.write.parquet(f"{tables_dir}/documents.parquet")
    spark.range(200).selectExpr(
        "id AS doc_id", "int(id % 10 = 0) AS toxic"
    ).write.parquet(f"{tables_dir}/labels.parquet")
    benchmark_df = make_documents_df(spark, [(0, benchmark_text)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_removes_only_expected_documents(spark, tables, tmp_path):
    sharded_rows = collect_records(corpus_pipeline.run(spark, tables, str(tmp_path)))
    stage_dfs = {
        name: spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    id_counts = {
        name: Counter(row["doc_id"] for row in collect_records(df.select("doc_id")))
        for name, df in stage_dfs.items()
    }
    schema = spark.read.parquet(f"{tables}/documents.parquet").schema
    assert all(
        df.schema == schema for name, df in stage_dfs.items() if name != "sharding"
    )

    assert set(range(311)) - set(id_counts["toxicity"]) == set(range(0, 300, 10))
    assert sorted(id_counts["toxicity"] - id_counts["near_dedup"]) == [
        5,
        300,
        301,
        303,
        306,
        307,
    ]
    assert sorted(id_counts["near_dedup"] - id_counts["decontamination"]) == [304]
    assert set(id_counts["mixing"]) <= set(id_counts["decontamination"])
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert id_counts["sharding"] == id_counts["mixing"]
    assert_shards_balanced_and_contiguous(sharded_rows, 24)
    assert_clashing_columns_preserved(sharded_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), tables
        ).collect()
        == []
    )
