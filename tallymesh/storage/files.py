"""File operations missing from the DataFrame API, for any Hadoop file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ()) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or ``None`` if nothing matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def set_stream_order(spark: SparkSession, path: str, position: int) -> None:
    """Set a file's modification time from ``position``, since file streams read oldest first."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, position * 1000, -1)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, in lexicographic order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedPath:
    """A file or directory created by this process. The library never deletes any other path.

    Instances are returned by ``allocate_folder`` and ``write_text_atomically``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]

    def remove(self) -> None:
        """Delete the path recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)


def allocate_folder(spark: SparkSession, parent: str, prefix: str) -> ManagedPath:
    """Return a unique directory path under ``parent`` for the caller to write to."""
    return ManagedPath(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> ManagedPath:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists.

    This is race-free only on file systems where rename never overwrites, such as HDFS.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")
    return ManagedPath(spark, path)
