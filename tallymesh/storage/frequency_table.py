"""A persistent table of exact item frequencies, updated incrementally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymesh.operators.frequencies import filter_valid_items
from tallymesh.storage.store import IncrementalStore, Table, keyed_schema


class FrequencyTable:
    """A table of ``*by, item, freq, first_seen, last_seen``.

    ``by`` maps key columns to their SQL types.
    """

    def __init__(
        self, spark: SparkSession, path: str, by: Mapping[str, str] | None = None
    ) -> None:
        self.by = dict(by or {})
        self.store = IncrementalStore(
            spark, path, {"content": "frequencies", "by": self.by}
        )
        columns_ddl = "item long, freq long, first_seen timestamp, last_seen timestamp"
        self._table = Table(
            "frequencies", keyed_schema(self.by, columns_ddl), self._merge
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.by, "item").agg(
            F.sum("freq").alias("freq"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def upsert(self, load_id: str, items_df: DataFrame, time_col: str) -> bool:
        """Increment counts of existing items and insert new ones, skipping already applied loads."""
        measures = {
            "freq": lit(1),
            "first_seen": col(time_col),
            "last_seen": col(time_col),
        }
        updates_df = filter_valid_items(items_df, list(self.by)).withColumns(measures)
        return self.store.apply(load_id, {self._table: updates_df})

    def read(self) -> DataFrame:
        """Return the frequencies aggregated over all applied loads."""
        return self.store.read(self._table)
