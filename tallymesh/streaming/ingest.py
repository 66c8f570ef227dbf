"""Exactly-once ingestion of text into typed tables, with malformed lines quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallymesh.sources.text import parse_edge_lines, parse_item_lines, get_valid_records
from tallymesh.storage import files
from tallymesh.storage.store import ChangeSet, Table
from tallymesh.streaming.job import StreamJob, run_stream

QUARANTINE = Table("quarantine", "line_id long, batch_time timestamp, line string")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, with their original text in ``line``."""
    return parsed_df.filter(col("malformed").isNotNull()).withColumnRenamed(
        "malformed", "line"
    )


class EdgeTable:
    """A table of ``file_name, src, dst`` and its quarantine, stored under one directory.

    A single streaming write routes the lines to two partitions. Spark's checkpoint tracks the
    processed files and its file sink commits both partitions atomically, so a repeated or
    interrupted load never loses or duplicates a line.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._data = f"{path}/lines"
        self._checkpoint = f"{path}/checkpoint"

    def load(
        self,
        lines_df: DataFrame,
        interval: str | None = None,
        timeout: float | None = None,
    ) -> None:
        """Append new rows from a stream of ``file_name, line``; see ``run_stream``."""
        kind = when(col("malformed").isNull(), "records").otherwise("quarantine")
        parsed_df = parse_edge_lines(lines_df.select("file_name", "line")).withColumn(
            "kind", kind
        )
        writer = (
            parsed_df.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", self._data)
        )
        run_stream(writer, self._checkpoint, interval, timeout)

    def _read(self, kind: str, columns_ddl: str) -> DataFrame:
        reader = self._spark.read.schema(
            f"file_name string, {columns_ddl}, kind string"
        )
        paths = [self._data] if files.exists(self._spark, self._data) else []
        return reader.parquet(*paths).filter(col("kind") == kind).drop("kind")

    def records(self) -> DataFrame:
        """Return the successfully parsed lines as typed rows."""
        return self._read("records", "src long, dst long")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines as ``file_name, line``."""
        return get_malformed_lines(self._read("quarantine", "malformed string"))


class ItemIngestJob(StreamJob):
    """Appends a stream of ``line_id, batch_time, line`` to a typed table and its quarantine."""

    caches_batches = True

    _ITEMS = Table(
        "items", "line_id long, batch_time timestamp, item long", compacts=False
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_item_lines(stream_df.select("line_id", "batch_time", "line"))

    def update(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(
            add={
                self._ITEMS: get_valid_records(batch_df, "drop"),
                QUARANTINE: get_malformed_lines(batch_df),
            }
        )

    def records(self) -> DataFrame:
        """Return the successfully parsed lines as ``line_id, batch_time, item``."""
        return self.store.read(self._ITEMS)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines as ``line_id, batch_time, line``."""
        return self.store.read(QUARANTINE)
