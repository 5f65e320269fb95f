"""Lookup tables that are usually small but may grow with the data, such as one row per region or per uploaded file.

Each is materialised once and its size is measured. Small tables are broadcast; large ones stay distributed and use a
shuffle join with salted hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from accountwatch.functions.literals import quote_identifier
from accountwatch.sources.workspace import checkpoint

MAX_SMALL_ROWS = 50_000
MAX_SMALL_BYTES = 16 * 1024 * 1024

# Only the most frequent keys are salted: any key outside the top HOT_KEYS has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000_000


@dataclass(frozen=True)
class Lookup:
    """A materialised DataFrame and whether it is small enough to broadcast."""

    frame: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint a DataFrame and measure its size in the same pass, without collecting rows to the driver."""
        observation = Observation()
        checkpointed_df = checkpoint(
            df.observe(
                observation, F.count("*").alias("rows"), _total_bytes(df).alias("bytes")
            )
        )
        is_small = (
            observation.get["rows"] <= MAX_SMALL_ROWS
            and observation.get["bytes"] <= MAX_SMALL_BYTES
        )
        return cls(
            checkpointed_df.coalesce(1) if is_small else checkpointed_df, is_small
        )

    @classmethod
    def settled(cls, df: DataFrame) -> Self:
        """Like ``of``, but collect a small result into a single partition of known size to avoid later shuffles."""
        lookup = cls.of(df)
        if not lookup.small:
            return lookup
        return cls(
            df.sparkSession.createDataFrame(lookup.frame.toArrow(), df.schema).coalesce(
                1
            ),
            True,
        )

    def where(self, condition: str | Column) -> Self:
        """Filter the lookup without materialising or measuring it again."""
        return type(self)(self.frame.where(condition), self.small)

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``rows`` of any size or skew, using a broadcast or salted join. Null keys do not match."""
        if self.small:
            return rows.join(F.broadcast(self.frame), list(keys), how)
        return _salted_join(rows, self.frame, list(keys), how)

    def with_totals(self, totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join totals to this lookup on low-cardinality keys. If the lookup is large, each of these is a hot key."""
        return (
            self.frame.join(totals_df, list(keys))
            if self.small
            else self.of(totals_df).join_to(self.frame, keys)
        )


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a summary DataFrame for reuse."""
    return Lookup.settled(df).frame


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small result, such as a model, to the driver. Raise rather than truncate above ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return table


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate how much memory the rows would take if collected to the driver."""
    return rows.select(_total_bytes(rows)).collect()[0][0]


def _total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate estimating total size: eight bytes per value, plus the text size of variable-length values."""
    var_length_cols = (
        quote_identifier(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary") or dtype.endswith(">")
    )
    size_exprs = [
        f"{8 * len(rows.columns)}L",
        *(f"nvl(octet_length(string({name})), 0)" for name in var_length_cols),
    ]
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across several tasks, replicating their lookup rows for each salt value."""
    salts_df = (
        rows.groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _salts"))
        .where("_salts > 1")
    )
    hot_keys_df = F.broadcast(
        checkpoint(salts_df.orderBy(F.desc("_salts")).limit(HOT_KEYS))
    )
    hash_cols = (
        quote_identifier(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), "_salts"), F.lit(0)
    )
    salted_df = (
        rows.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
