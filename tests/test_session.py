"""Tests for the library's Spark configuration defaults and concurrent execution of actions."""

import pytest

from accountwatch.operators.features import add_features
from accountwatch.session import (
    configure_codegen_limit,
    run_concurrently,
    configure_shuffle_partitions,
)
from tests.support import frame, stop

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(
    ("input_bytes", "expected"), [(0, None), (2**40, 16_384), (100 * 2**40, 200_000)]
)
def test_shuffle_partitions_scale_with_input_size(
    spark, configured, input_bytes, expected
):
    configured(SHUFFLE_PARTITIONS_KEY, None)
    configure_shuffle_partitions(spark, input_bytes)
    assert int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == (
        expected or spark.sparkContext.defaultParallelism
    )


def test_explicit_session_config_is_not_overridden(spark, configured):
    configured(SHUFFLE_PARTITIONS_KEY, "5")
    configured("spark.sql.codegen.hugeMethodLimit", "9999")
    configure_shuffle_partitions(spark, 2**40)
    configure_codegen_limit(spark)
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get("spark.sql.codegen.hugeMethodLimit"),
    ) == ("5", "9999")


def test_transformation_does_not_modify_session_config(spark, configured):
    configured("spark.sql.codegen.hugeMethodLimit", None)
    original_conf = spark.conf.getAll
    add_features(frame(spark, "account_snapshots", []))
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_result_order_and_completes_other_actions_on_failure(
    spark,
):
    assert run_concurrently(spark, spark.range(9).count, spark.range(2).count) == [9, 2]
    results = []
    with pytest.raises(InterruptedError):
        run_concurrently(spark, stop, lambda: results.append(spark.range(3).count()))
    assert results == [3]
