"""Streaming sources: sockets and directories of text or Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lpad, unix_millis
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymesh.arguments import require_positive
from tallymesh.sources.text import with_file_name, parse_item_lines, get_valid_records
from tallymesh.storage import files

SOCKET_PREFIX = "socket://"


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark silently skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader
    require_positive(files_per_batch=files_per_batch)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if files.is_file(spark, path) else path


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, oldest first."""
    return (
        _file_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def read_line_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``line`` from ``socket://host:port``, or ``file_name, line, file`` from a path.

    ``file`` uniquely identifies each file and sorts by modification time. Sockets are not
    replayable, so only jobs that read files can resume after a stop.
    """
    if not source.startswith(SOCKET_PREFIX):
        padded_mtime = lpad(unix_millis("_metadata.file_modification_time"), 19, "0")
        file_key = concat(padded_mtime, "_metadata.file_path").alias("file")
        return with_file_name(
            _file_reader(spark, files_per_batch).text(_to_stream_path(spark, source)),
            file_key,
        )
    host, _, port = source.removeprefix(SOCKET_PREFIX).rpartition(":")
    if not (host and port.isdecimal() and 0 < int(port) < 2**16):
        raise ValueError(f"expected {SOCKET_PREFIX}host:port, got {source!r}")
    # Use a single partition to preserve arrival order within each batch.
    reader = spark.readStream.format("socket").options(
        host=host, port=port, numPartitions=1
    )
    return reader.load().toDF("line")


def read_item_stream(
    spark: SparkSession,
    source: str,
    on_error: str = "fail",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``item`` from text with one integer per line; see ``read_line_stream``."""
    parsed_df = parse_item_lines(read_line_stream(spark, source, files_per_batch))
    return get_valid_records(parsed_df, on_error).select("item")
