"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Most joins here read an aggregate, so hot keys are detected by counting and salted explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Sized, snapshot

# Fraction of an average partition that one key can fill before it is worth salting.
_MAX_UNSALTED_SHARE = 0.25

# Salt buckets hash to arbitrary partitions, so over-split each key by this factor to balance load.
_SALT_FACTOR = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, each with its number of salt buckets.

    The number of keys is capped at the shuffle partition count. This bounds the broadcast size,
    and any omitted key has fewer rows than an average partition. In each method, ``on`` names the
    key columns of the input DataFrame.
    """

    table: DataFrame | None = None

    @classmethod
    def among(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        count_col: str,
        max_key_rows: int | None = None,
        total_rows: int = 0,
    ) -> "HotKeys":
        """Select the hot keys from a table of per-key row counts.

        If ``total_rows`` is given, a key must also exceed ``_MAX_UNSALTED_SHARE`` of an average
        partition. The scan is skipped if ``max_key_rows`` is given and within the threshold.
        """
        limits = Limits.of(counts_df)
        threshold = max(
            limits.hot_key_rows,
            int(total_rows / limits.partitions * _MAX_UNSALTED_SHARE),
        )
        if max_key_rows is not None and max_key_rows <= threshold:
            return cls()
        num_salts = least(
            ceil(col(count_col) * _SALT_FACTOR / threshold),
            lit(_SALT_FACTOR * limits.partitions),
        )
        hot_keys = snapshot(
            counts_df.filter(col(count_col) > threshold)
            .orderBy(desc(count_col), *keys)
            .limit(limits.partitions)
            .select(*keys, num_salts.cast("int").alias("_ways"))
        )
        return cls(hot_keys.frame if hot_keys.rows else None)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting ``rows`` per key, which scans the key columns once."""
        return cls.among(
            rows.groupBy(*keys).agg(count("*").alias("_rows")), keys, "_rows"
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def _match(self, rows: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        return rows.join(broadcast(self.table.toDF(*on, "_ways")), list(on), how)

    def mark(self, rows: DataFrame, on: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether each row has a hot key."""
        if not self:
            return rows.withColumn(flag_col, lit(False))
        joined_df = self._match(rows, on, "left")
        return joined_df.withColumn(flag_col, col("_ways").isNotNull()).drop("_ways")

    def separate(
        self, rows: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and those without."""
        if not self:
            return rows.filter(lit(False)), rows
        return self._match(rows, on, "semi"), self._match(rows, on, "anti")

    def scatter(self, rows: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Add ``salt_col`` to distribute a hot key's distinct rows across its salt buckets.

        The salt is a hash of the row, so it is deterministic across task retries.
        """
        if not self:
            return rows.withColumn(salt_col, lit(0))
        scalar_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(xxhash64(*scalar_cols), coalesce("_ways", lit(1)))
        return (
            self._match(rows, on, "left")
            .withColumn(salt_col, salt.cast("int"))
            .drop("_ways")
        )

    def replicate(self, rows: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each hot-key row once per salt value that ``scatter`` can assign to its key."""
        if not self:
            return rows.withColumn(salt_col, lit(0))
        salts = sequence(lit(0), coalesce("_ways", lit(1)) - 1)
        return (
            self._match(rows, on, "left")
            .withColumn(salt_col, explode(salts))
            .drop("_ways")
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Join skewed ``rows`` to a table with few rows per key (inner, left, semi or anti)."""
        join_keys = [*on, *also_on]
        if self:
            rows = self.scatter(rows, on, "_salt")
            table = self.replicate(table, on, "_salt")
            join_keys.append("_salt")
        if tasks:
            rows = rows.repartition(tasks, *join_keys)
            table = table.repartition(tasks, *join_keys).hint("shuffle_hash")
        return rows.join(table, join_keys, how).drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    table: Sized,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``table``, broadcasting it if small and salting otherwise.

    Pass ``hot`` if the hot keys of ``rows`` are already known; otherwise they are detected by
    counting. ``also_on`` lists additional join keys that are not part of the hot key. Spark sorts
    fastest when the highest-cardinality column comes first.

    Setting ``tasks`` makes the salted join a shuffle hash join. If each partition of ``table`` fits
    in memory, ``rows`` is streamed through the join without sorting or spilling.
    """
    if table.is_small:
        return rows.join(broadcast(table.frame), [*on, *also_on], how)
    if hot is None:
        hot = HotKeys.of(rows, on)
    return hot.join(rows, table.frame, on, how, also_on, tasks)
