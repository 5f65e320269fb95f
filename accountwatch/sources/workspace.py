"""Manage the shared directory that lets checkpoints and scratch tables survive executor loss."""

import re
import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(
        prefix="accountwatch-", ignore_cleanup_errors=True
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = _get_local_temp_dir().name
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the checkpoint directory, freezing its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
