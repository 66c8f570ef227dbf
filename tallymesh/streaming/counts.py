"""Running exact counts over a stream with an ``item`` column.

The functions are plain streaming transformations for any sink. The classes apply them to each
micro-batch and merge the results into a stored table.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallymesh.arguments import require_range
from tallymesh.operators.frequencies import (
    filter_valid_items,
    filter_range,
    in_range,
    item_frequencies,
)
from tallymesh.plans.combining import sum_by_key
from tallymesh.plans.scratch import snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join
from tallymesh.storage.store import ChangeSet, Table, keyed_schema
from tallymesh.streaming.job import StreamJob

_FREQUENCIES = Table(
    "frequencies", "item long, freq long", partial(sum_by_key, ["item"])
)


def stream_item_counts(
    stream_df: DataFrame, left: int, right: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return running totals ``*by, total_items, range_items`` before and after the range filter."""
    return (
        filter_valid_items(stream_df, by)
        .groupBy(*by)
        .agg(
            count("*").alias("total_items"),
            count_if(in_range(left, right)).alias("range_items"),
        )
    )


def stream_frequencies(stream_df: DataFrame, left: int, right: int) -> DataFrame:
    """Return running ``item, freq`` counts; state holds one row per distinct item in the range."""
    return item_frequencies(filter_range(stream_df, left, right))


class ItemCountsJob(StreamJob):
    """Commits ``stream_item_counts`` after every batch. ``by`` maps key columns to SQL types."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        left: int,
        right: int,
        by: Mapping[str, str] | None = None,
    ) -> None:
        require_range(left, right)
        self._range = (left, right)
        self._by = dict(by or {})
        super().__init__(spark, state_dir, range=self._range, by=self._by)
        schema = keyed_schema(self._by, "total_items long, range_items long")
        self._counts = Table("counts", schema, partial(sum_by_key, list(self._by)))

    def update(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(
            add={
                self._counts: stream_item_counts(batch_df, *self._range, list(self._by))
            }
        )

    def counts(self) -> DataFrame:
        """Return ``*by, total_items, range_items`` as of the last batch."""
        return self.store.read(self._counts)


class FrequenciesJob(StreamJob):
    """Maintains a table of ``stream_frequencies``, writing only the items present in each batch."""

    def __init__(
        self, spark: SparkSession, state_dir: str, left: int, right: int
    ) -> None:
        require_range(left, right)
        self._range = (left, right)
        super().__init__(spark, state_dir, range=self._range)

    def update(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(add={_FREQUENCIES: stream_frequencies(batch_df, *self._range)})

    def frequencies(self) -> DataFrame:
        """Return ``item, freq`` as of the last batch."""
        return self.store.read(_FREQUENCIES)


class DeduplicatedFrequenciesJob(StreamJob):
    """Maintains exact frequencies of a stream where rows sharing an integer ``key`` are duplicates.

    Duplicates may arrive arbitrarily far apart, so no watermark can safely evict a key. Keys are
    therefore kept in a table rather than in Spark's state store. Each batch scans only the stored
    keys within its own key range, and drops its duplicates before they are shuffled.
    """

    # Sorted files let a scan skip row groups outside a batch's key range.
    _SEEN = Table("seen", "key long", lambda df: df.sortWithinPartitions("key"))

    def __init__(self, spark: SparkSession, state_dir: str, key: str) -> None:
        self._key = key
        super().__init__(spark, state_dir, key=key)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        key = col(self._key).cast("long").alias("key")
        return filter_valid_items(stream_df, [self._key]).select(key, "item")

    def update(self, batch_df: DataFrame) -> ChangeSet:
        batch_snapshot = snapshot(
            batch_df.distinct(), lowest=F.min("key"), highest=F.max("key")
        )
        new_df = batch_snapshot.frame
        if batch_snapshot.rows and self.store.version:
            in_key_range = col("key").between(
                batch_snapshot.stats["lowest"], batch_snapshot.stats["highest"]
            )
            seen_keys_df = self.store.read_unmerged(self._SEEN).filter(in_key_range)
            duplicate_keys_df = skew_aware_join(
                seen_keys_df, batch_snapshot.select("key"), ["key"], "semi", HotKeys()
            )
            new_df = snapshot(new_df.join(duplicate_keys_df, "key", "anti")).frame
        increments_df = new_df.withColumn("freq", lit(1))
        return ChangeSet(add={self._SEEN: new_df, _FREQUENCIES: increments_df})

    def frequencies(self) -> DataFrame:
        """Return ``item, freq`` as of the last batch."""
        return self.store.read(_FREQUENCIES)
