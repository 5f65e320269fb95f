"""Track completed job steps so that a restarted job can skip them."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from accountwatch.sources import files


class ProgressTracker:
    """Persist completed steps, each with a signature of its inputs.

    A step is recorded after its output is committed, and every step is idempotent. A progress file corrupted by an
    interrupted run therefore only causes recomputation.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._path = f"{output}/_progress.json"
        try:
            self._steps = (
                files.read_json(spark, self._path)
                if files.exists(spark, self._path)
                else {}
            )
        except json.JSONDecodeError:
            self._steps = {}

    def is_done(self, step: str, signature: str) -> bool:
        """Return whether the step was completed with the same signature."""
        return self._steps.get(step) == signature

    def recalled(self, key: str) -> str | None:
        """Return the stored step signature or pinned value for the key, or None if there is none."""
        return self._steps.get(key)

    def pinned(self, key: str, value: str) -> str:
        """Return the stored value (e.g. the run date), saving ``value`` on first use so that restarts reuse it."""
        self._store({key: value, **self._steps})
        return self._steps[key]

    def record(self, signatures: Mapping[str, str]) -> None:
        """Mark steps as complete."""
        self._store({**self._steps, **signatures})

    def forget(self, steps: Iterable[str]) -> None:
        """Mark steps as incomplete before their output is overwritten."""
        stale_steps = set(steps)
        self._store(
            {
                step: signature
                for step, signature in self._steps.items()
                if step not in stale_steps
            }
        )

    def _store(self, steps: dict[str, str]) -> None:
        if steps != self._steps:
            files.write_json(self._spark, self._path, steps)
            self._steps = steps
