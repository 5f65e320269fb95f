"""A Parquet table updated by adding versioned delta directories, so an interrupted write never affects readers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.operators.ordering import latest_per_key
from accountwatch.sources import files
from accountwatch.sources.writers import write_table

# Minimum number of delta directories to compact at once.
MERGE_AT_LEAST = 4

# Parquet checks every range against every page's statistics, so adjacent ranges are merged above this limit.
MAX_RANGES = 128

_NUMBER, _PLACE = "_version", "_place"


class _DeltaDirectory(NamedTuple):
    """A directory containing the rows that changed in versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with primary key ``keys``, where write cost is proportional to the size of the update.

    Rows are sorted by ``place``, a bigint sort key expression over the key columns, so point lookups skip nearly all
    Parquet pages. It defaults to the hash of the first key.

    A directory is committed once Spark writes its _SUCCESS marker and is immutable afterwards, so retrying a version
    is idempotent. Nothing is deleted, but a directory whose versions are covered by a later one can safely be expired.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    place: str | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max((delta.last for delta in self._folders()), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        deltas = self._folders()
        if not deltas:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return self._current(
            self.spark.read.parquet(*(delta.path for delta in deltas)), deltas
        )

    def read_before(
        self, version: int, template_df: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot preceding ``version`` with the schema of ``template_df``; empty if there is none.

        If given, ``only`` filters the result with a semi join. Its columns must be keys that determine the sort key.
        """
        deltas = self._folders(before=version)
        if not deltas:
            return template_df.where("false")
        df = self._scan(deltas, template_df)
        if only is not None:
            df = df.where(self._ranges(only)).join(
                only.distinct(), only.columns, "left_semi"
            )
        return self._current(df, deltas).select(template_df.columns)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Write a full snapshot as ``version``."""
        if version >= self.next_version():
            self._write(version, 0, self._stamped(rows, version))

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Write inserted and updated rows as ``version``, leaving all other rows unchanged."""
        deltas = self._folders()
        if deltas and version <= deltas[0].last:
            return
        start, df = version, self._stamped(rows, version)
        if to_merge := self._outgrown(deltas):
            start = to_merge[-1].first
            df = latest_per_key(
                df.union(self._scan(to_merge, rows)), self.keys, [_NUMBER]
            )
        self._write(
            version, start, df.repartitionByRange(_PLACE).sortWithinPartitions(_PLACE)
        )

    def _write(self, version: int, start_version: int, stamped: DataFrame) -> None:
        write_table(stamped, self.path, f"{start_version:09d}-{version:09d}")

    def _folders(self, before: int | None = None) -> list[_DeltaDirectory]:
        """List the committed delta directories that make up the snapshot, newest first."""
        paths = (
            marker.removesuffix("/_SUCCESS")
            for marker in files.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        )
        committed = (
            _DeltaDirectory(*map(int, path.rsplit("/", 1)[-1].split("-")), path)
            for path in paths
        )
        active = []
        for delta in sorted(committed, key=lambda delta: -delta.last):
            if before is None or delta.last < before:
                active.append(delta)
                before = delta.first
        return active

    def _outgrown(self, deltas: list[_DeltaDirectory]) -> list[_DeltaDirectory]:
        """Select the directories to compact, back to the oldest that is no larger than all newer ones combined.

        A directory is only rewritten once at least as much data has been added after it, which limits write
        amplification while keeping the directory count low.
        """
        newer_bytes = count = 0
        for position, delta in enumerate(
            deltas if len(deltas) >= MERGE_AT_LEAST else (), start=1
        ):
            size_bytes = files.get_total_bytes(self.spark, delta.path)
            count = (
                position
                if size_bytes <= newer_bytes and position >= MERGE_AT_LEAST
                else count
            )
            newer_bytes += size_bytes
        return deltas[:count]

    def _ranges(self, keys_df: DataFrame) -> str:
        """Build a predicate of a few narrow sort key ranges covering all keys. An outlier gets its own range."""
        sort_keys = keys_df.selectExpr(self._place_column())
        shifts = range(0, 64, 4)
        counts = sort_keys.selectExpr(
            *(
                f"approx_count_distinct(shiftright({_PLACE}, {bits}), 0.2)"
                for bits in shifts
            )
        )
        shift = next(
            bits
            for bits, count in zip(shifts, counts.first(), strict=True)
            if count <= MAX_RANGES
        )
        ranges = (
            sort_keys.groupBy(F.shiftright(_PLACE, shift))
            .agg(F.min(_PLACE), F.max(_PLACE))
            .collect()
        )
        return (
            " OR ".join(
                f"({_PLACE} >= {low}L AND {_PLACE} <= {high}L)"
                for _, low, high in ranges
            )
            or "false"
        )

    def _place_column(self) -> str:
        return f"bigint({self.place or f'xxhash64({self.keys[0]})'}) AS {_PLACE}"

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.selectExpr("*", f"{version:d}L AS {_NUMBER}", self._place_column())

    def _scan(self, deltas: list[_DeltaDirectory], template_df: DataFrame) -> DataFrame:
        reader = template_df.sparkSession.read.schema(
            self._stamped(template_df, 0).schema
        )
        return reader.parquet(*(delta.path for delta in deltas))

    def _current(self, rows: DataFrame, deltas: list[_DeltaDirectory]) -> DataFrame:
        return (
            latest_per_key(rows, self.keys, [_NUMBER]) if len(deltas) > 1 else rows
        ).drop(_NUMBER, _PLACE)
