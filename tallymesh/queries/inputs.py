"""Shared parameters and inputs for the standard queries."""

from datetime import UTC, date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, unix_micros

from tallymesh.arguments import LONG_MIN
from tallymesh.functions.calendar import utc_date
from tallymesh.functions.sketch_hashing import AffineHashing, SeededHashing
from tallymesh.plans.scratch import new_output_path, scratch_folder
from tallymesh.sources.archives import Archive
from tallymesh.sources.tables import LINE_ORDER, read_table
from tallymesh.sources.text import write_text_files
from tallymesh.streaming.job import StreamJob

# Inclusive bounds of the item range filter.
ITEM_RANGE = (100, 50_000)

# Sort keys that define the arrival order of item_arrivals.
ARRIVAL_ORDER = ("received_at", "arrival_id")

# Arrivals before SECOND_WEEK_START are historical data; labels from HOLDOUT_START on are held out.
SECOND_WEEK_START = datetime(2025, 3, 10, tzinfo=UTC)
HOLDOUT_START = date(2025, 3, 13)

# Fixed hash coefficients (a, b) for colouring runs 0 to 4, all modulo 8191.
COLORING_COEFFICIENTS = (
    (1237, 567),
    (4099, 17),
    (7001, 3300),
    (2741, 8100),
    (5923, 2048),
)

NARROW_SKETCH = SeededHashing(depth=7, width=1024)
STANDARD_SKETCH = SeededHashing(depth=7, width=4096)
WIDE_SKETCH = SeededHashing(depth=9, width=65536)
SHARED_WIDTH = 1024

Job = TypeVar("Job", bound=StreamJob)


def load_shared_hashing(
    spark: SparkSession, data_dir: str, width: int = SHARED_WIDTH
) -> AffineHashing:
    """Load the hash functions shared by stored sketches from the sketch_hashes table."""
    return AffineHashing.from_table(read_table(spark, data_dir, "sketch_hashes"), width)


def write_and_reload(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that reads the written files."""
    path = new_output_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def restore_edge_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the text files archived in edge_lines to a scratch folder and return its path."""
    path = scratch_folder(spark, "edge-files").path
    write_text_files(read_table(spark, data_dir, "edge_lines"), path)
    return path


def read_dated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read item_arrivals and add ``received_on``, the UTC date of ``received_at``."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    return arrivals_df.withColumn("received_on", utc_date("received_at"))


def restore_item_files(spark: SparkSession, data_dir: str) -> str:
    """Restore item_lines to a scratch folder, one text file per batch, and return its path."""
    path = scratch_folder(spark, "item-files").path
    # Flip the sign bit so that hex-encoded timestamps sort chronologically.
    file_name = lpad(F.hex(unix_micros("batch_time").bitwiseXOR(LONG_MIN)), 16, "0")
    lines_df = read_table(spark, data_dir, "item_lines").withColumn(
        "file_name", file_name
    )
    write_text_files(lines_df, path, order="line_id")
    return path


def unordered_archive(
    spark: SparkSession, data_dir: str, table_name: str = "item_arrivals"
) -> Archive:
    """Load a table as an archive for streaming jobs that do not depend on row order."""
    return Archive.in_file_order(read_table(spark, data_dir, table_name))


def line_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Load item_lines as an archive for streaming jobs that require arrival order."""
    return Archive(read_table(spark, data_dir, "item_lines"), LINE_ORDER)


def backfill(job: Job, archive: Archive) -> Job:
    """Replay an archive through a job, stopping after one slice and resuming from the checkpoint."""
    return job.consume(archive.first(1)).consume(archive)
