"""The model registry: a directory containing the ``model_registry``, ``model_terms`` and ``model_trees`` tables.

The registry is append-only. The production model is the most recently promoted one, so a promotion is committed by
the single file containing its entry, and readers always see exactly one production model. A rollback appends a new
entry for an earlier version, and the latest entry per version takes precedence. A single writer is assumed. A
standalone saved model is a registry with one entry.
"""

import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.models.fetching import fetch_model_parts
from accountwatch.models.model import EXTERNAL, TREE_KINDS, RiskModel, Term
from accountwatch.operators.evaluation import SELECTION_RULE
from accountwatch.operators.lookup import collect_bounded
from accountwatch.schema import TABLES, to_ddl
from accountwatch.session import run_concurrently
from accountwatch.sources import files
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.records import records_to_dataframe
from accountwatch.sources.writers import write_table

VERSION = "model_version"

MAX_VERSIONS = 100_000
_NODES_PER_FILE = 250_000

_ENTRIES = "model_registry"
_TERMS = "model_terms"
_TREES = "model_trees"
_ENTRY_TYPES = {
    **TABLES[_ENTRIES],
    "promotion_id": "string",
    "selection_rule": "string",
    "replaces": "bigint",
}

Entry = dict[str, Any]


class Registry:
    """A versioned model registry backed by a single directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def production(self) -> RiskModel:
        """Load the most recently promoted model, which may not be the highest version after a rollback."""
        return self._load(self._required_entries()[-1:])[0]

    def model(self, version: int) -> RiskModel:
        """Load the model with the given version."""
        return self._load([self._entry_of(version, self._required_entries())])[0]

    def versions(self) -> list[int]:
        """Return all versions in promotion order, with the production version last."""
        return [entry[VERSION] for entry in self._required_entries()]

    def models(self, kinds: Sequence[str] | None = None) -> list[RiskModel]:
        """Load all non-external models in promotion order, optionally filtered by ``kinds``."""
        entries = [
            entry
            for entry in self._required_entries()
            if entry["model_type"] != EXTERNAL
        ]
        return self._load(
            [
                entry
                for entry in entries
                if kinds is None or entry["model_type"] in kinds
            ]
        )

    def stages(self) -> DataFrame:
        """Return each version with its ``stage`` and a flag for whether the production model ``replaced`` it."""
        *_, production = entries = self._required_entries()
        return records_to_dataframe(self.spark, entries, _ENTRY_TYPES).select(
            VERSION,
            "model_name",
            F.when(F.col(VERSION) == production[VERSION], "production")
            .otherwise("archive")
            .alias("stage"),
            F.col(VERSION).eqNullSafe(production["replaces"]).alias("replaced"),
            "validation_metrics.threshold",
            F.expr("validation_metrics.f1 AS validation_f1"),
            F.expr("test_metrics.f1 AS test_f1"),
        )

    def promote(self, model: RiskModel, promotion_id: str) -> int:
        """Promote the model to production under a new version and return that version.

        Idempotent: retrying a committed ``promotion_id`` returns its existing version.
        """
        entries = self._entries()
        for entry in entries:
            if entry["promotion_id"] == promotion_id:
                self._describe("production/champion", entries[-1])
                return entry[VERSION]

        version = max((entry[VERSION] for entry in entries), default=0) + 1
        self._write_parts(model, version)
        self._enter(
            _build_entry(
                model, version, promotion_id=promotion_id, selection_rule=SELECTION_RULE
            ),
            entries,
        )
        return version

    def roll_back(self, version: int) -> datetime:
        """Restore a version to production, unless it is already there, and return its promotion time in UTC.

        Raises before writing anything if the version does not exist or cannot be used for scoring.
        """
        entries = self._required_entries()
        target = self._entry_of(version, entries)
        if self._load([target])[0].kind == EXTERNAL:
            raise ValueError(f"Version {version} has no stored model to roll back to")
        if target is entries[-1]:
            self._describe("production/champion", target)
            return target["promoted_at"]
        return self._enter(
            {**target, "promoted_at": _now(), "selection_rule": "rollback"}, entries
        )["promoted_at"]

    def save_only(self, model: RiskModel) -> None:
        """Overwrite the registry so that this model is its only entry."""
        self._write_parts(model, 1)
        write_table(
            records_to_dataframe(self.spark, [_build_entry(model, 1)], _ENTRY_TYPES),
            self.folder,
            f"{_ENTRIES}.parquet",
        )

    def copy_to(self, folder: str) -> Self:
        """Return a registry at ``folder`` to promote into, seeded from this one unless it already has entries."""
        destination = type(self)(self.spark, folder)
        if not destination._entries():
            entries = self._required_entries()
            tables = [
                name
                for name in (_TERMS, _TREES)
                if files.exists(self.spark, table_path(self.folder, name))
            ]
            run_concurrently(
                self.spark, *(self._copier(name, folder) for name in tables)
            )
            write_table(
                records_to_dataframe(self.spark, entries, _ENTRY_TYPES),
                folder,
                f"{_ENTRIES}.parquet",
            )
        return destination

    def _enter(self, entry: Entry, existing_entries: Sequence[Entry]) -> Entry:
        """Append a new production entry and archive the one it replaces."""
        if existing_entries:
            previous = existing_entries[-1]
            # Guard against clock skew: the new entry must have the latest timestamp.
            promoted_at = max(
                entry["promoted_at"],
                previous["promoted_at"] + timedelta(microseconds=1),
            )
            entry = {**entry, "promoted_at": promoted_at, "replaces": previous[VERSION]}
            archived = {
                **previous,
                "archived_at": promoted_at.replace(tzinfo=UTC).isoformat(),
            }
            self._describe(f"archive/version-{previous[VERSION]}", archived)
        self._describe("staging/champion", entry)
        records_to_dataframe(self.spark, [entry], _ENTRY_TYPES).write.parquet(
            table_path(self.folder, _ENTRIES), mode="append"
        )
        self._describe("production/champion", entry)
        return entry

    def _describe(self, name: str, entry: Entry) -> None:
        """Write an entry as JSON for users and external tools. The library itself only reads the tables."""
        files.write_json(self.spark, f"{self.folder}/{name}.json", entry)

    def _copier(self, table: str, folder: str) -> Callable[[], DataFrame]:
        return partial(
            write_table,
            read_table(self.spark, self.folder, table),
            folder,
            f"{table}.parquet",
            VERSION,
        )

    def _entries(self) -> list[Entry]:
        """Return the latest entry for each version, in promotion order."""
        path = table_path(self.folder, _ENTRIES)
        if not files.exists(self.spark, path):
            return []
        history = collect_bounded(
            self.spark.read.schema(to_ddl(_ENTRY_TYPES)).parquet(path),
            MAX_VERSIONS,
            "promotions",
        )
        entries = sorted(
            history.to_pylist(),
            key=lambda entry: (entry["promoted_at"], entry[VERSION]),
        )
        latest_by_version = {entry[VERSION]: entry for entry in entries}
        return [
            entry for entry in entries if entry is latest_by_version[entry[VERSION]]
        ]

    def _entry_of(self, version: int, entries: Sequence[Entry]) -> Entry:
        for entry in entries:
            if entry[VERSION] == version:
                return entry
        raise FileNotFoundError(f"There is no model version {version} in {self.folder}")

    def _required_entries(self) -> list[Entry]:
        if entries := self._entries():
            return entries
        raise FileNotFoundError(f"There is no production model in {self.folder}")

    def _load(self, entries: Sequence[Entry]) -> list[RiskModel]:
        """Load the models in a single fetch so that the size limit applies to their combined size."""
        versions_by_table = {
            _TERMS: [
                entry[VERSION] for entry in entries if entry["model_type"] != EXTERNAL
            ],
            _TREES: [
                entry[VERSION] for entry in entries if entry["model_type"] in TREE_KINDS
            ],
        }
        part_dfs = {
            table: read_table(self.spark, self.folder, table).where(
                F.col(VERSION).isin(versions)
            )
            for table, versions in versions_by_table.items()
            if versions and files.exists(self.spark, table_path(self.folder, table))
        }
        fetched = (
            dict(zip(part_dfs, fetch_model_parts(*part_dfs.values()), strict=True))
            if part_dfs
            else {}
        )

        def get_part(table: str, version: int) -> pa.Table | None:
            if version not in versions_by_table[table]:
                return None
            if table in fetched and (
                rows := fetched[table].filter(pc.field(VERSION) == version)
            ):
                return rows.drop_columns(VERSION)
            raise FileNotFoundError(
                f"Model version {version} has no rows in {table_path(self.folder, table)}"
            )

        return [
            _model_from_entry(
                entry,
                get_part(_TERMS, entry[VERSION]),
                get_part(_TREES, entry[VERSION]),
            )
            for entry in entries
        ]

    def _write_parts(self, model: RiskModel, version: int) -> None:
        """Write terms and trees partitioned by version, so a retry overwrites any partial output."""
        if model.terms:
            column_types = {
                name: dtype for name, dtype in TABLES[_TERMS].items() if name != VERSION
            }
            terms_df = records_to_dataframe(
                self.spark, [term._asdict() for term in model.terms], column_types
            )
            write_table(
                terms_df, table_path(self.folder, _TERMS), f"{VERSION}={version}"
            )
        if model.nodes is not None:
            schema = to_ddl(
                {name: TABLES[_TREES][name] for name in model.nodes.column_names}
            )
            num_files = math.ceil(len(model.nodes) / _NODES_PER_FILE)
            nodes_df = self.spark.createDataFrame(model.nodes, schema).coalesce(
                num_files
            )
            write_table(
                nodes_df, table_path(self.folder, _TREES), f"{VERSION}={version}"
            )


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _model_from_entry(
    entry: Entry, terms: pa.Table | None, nodes: pa.Table | None
) -> RiskModel:
    return RiskModel(
        name=entry["model_name"],
        kind=entry["model_type"],
        terms=(
            tuple(Term(**term) for term in terms.sort_by("term_no").to_pylist())
            if terms
            else ()
        ),
        intercept=entry["intercept"],
        nodes=nodes,
        version=entry[VERSION],
        validation_metrics=entry["validation_metrics"],
        test_metrics=entry["test_metrics"],
    )


def _build_entry(model: RiskModel, version: int, **extra_fields: Any) -> Entry:
    return {
        VERSION: version,
        "model_name": model.name,
        "model_type": model.kind,
        "promoted_at": _now(),
        "intercept": model.intercept,
        "validation_metrics": model.validation_metrics,
        "test_metrics": model.test_metrics,
        **extra_fields,
    }
