"""Shared streaming helpers for reading file sources, starting queries and merging micro-batches into stored state.

No stream uses a watermark: rows can arrive weeks late and outcomes are revised for months, and none may be dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from accountwatch.schema import TABLES, to_ddl
from accountwatch.session import run_concurrently
from accountwatch.sources import files
from accountwatch.sources.readers import require_source
from accountwatch.sources.versioned import VersionedTable
from accountwatch.sources.workspace import checkpoint
from accountwatch.validation import require_columns

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_increment: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of ``table``.

    Existing files must contain the declared columns, since the stream would silently read a missing column as null.
    """
    dataset_name = f"The feed of {table}"
    require_source(spark, path, dataset_name)
    if sample_file := files.find_data_file(spark, path):
        sample_df = spark.read.option("basePath", path).parquet(sample_file)
        require_columns(sample_df.columns, tuple(TABLES[table]), dataset_name)
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return (
        reader.option("maxFilesPerTrigger", files_per_increment)
        if files_per_increment
        else reader
    ).parquet(path)


def build_stream_writer(
    df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints under ``output`` and triggers every ``interval`` (``availableNow`` if unset)."""
    writer = df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed after a restart."""
    return (
        build_stream_writer(df, output, interval)
        .outputMode(mode)
        .foreachBatch(handler)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context. Session settings take precedence."""
    settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_upsert_handler(
    table: VersionedTable,
    lookup_keys: Sequence[str],
    on_change: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Build a ``start_foreach_batch`` handler that upserts each key's latest values into ``table`` and reports changes.

    Every non-key column must be a struct whose leading fields order its versions. ``on_change`` receives the keys, the
    current values, and the previous values as ``<column>_before`` so that it can retract their contribution; Spark's
    built-in streaming aggregation does not expose previous values. It receives a row for every key in the micro-batch
    and every stored key that matches one of them on ``lookup_keys``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        value_cols = [name for name in batch_df.columns if name not in table.keys]
        existing_df = table.read_before(
            batch_id, batch_df, only=batch_df.select(*lookup_keys)
        )
        previous_df = existing_df.withColumns(
            {f"{name}_before": F.col(name) for name in value_cols}
        )
        combined_df = previous_df.unionByName(batch_df, allowMissingColumns=True)
        max_exprs = (
            F.expr(f"max({name}) AS {name}")
            for name in combined_df.columns
            if name not in table.keys
        )
        merged_df = checkpoint(combined_df.groupBy(*table.keys).agg(*max_exprs))

        changed_df = merged_df.where(
            " OR ".join(f"NOT ({name} <=> {name}_before)" for name in value_cols)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(batch_id, changed_df.select(batch_df.columns)),
            lambda: on_change(merged_df, batch_id),
        )

    return upsert_batch
