"""Helpers for building small test inputs and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymesh.plans.scratch import scratch_folder
from tallymesh.sources.streams import read_parquet_stream
from tallymesh.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(seconds=0, **kwargs):
    return START + timedelta(seconds=seconds, **kwargs)


def arrow_table(records, schema):
    """Build an Arrow table. ``schema`` is a DDL string or the name of a standard table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in records]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, records, schema="graph_edges"):
    return spark.createDataFrame(arrow_table(records, schema))


def item_frame(spark, items):
    return frame(spark, [(item,) for item in items], "item long")


def sort_rows(records):
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def rows(result):
    """Return the rows of a DataFrame or Arrow table, sorted with nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, tolerating float error due to summation order."""
    actual = rows(result)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def final_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def write_batches(directory, batches):
    """Write one text file per batch, with increasing mtimes so a stream reads them in order."""
    directory.mkdir()
    for index, batch in enumerate(batches):
        path = directory / f"batch-{index}.txt"
        path.write_text("".join(f"{item}\n" for item in batch))
        os.utime(path, (timestamp_at(index).timestamp(),) * 2)
    return str(directory)


def replay_loads(loads):
    """Append each DataFrame to a shared directory, yielding a stream over it after each write."""
    source_dir = None
    for df in loads:
        source_dir = source_dir or scratch_folder(df.sparkSession, "replay").path
        df.write.mode("append").parquet(source_dir)
        yield read_parquet_stream(df.sparkSession, source_dir, df.schema)


def consume_all(job, streams):
    for stream in streams:
        job.consume(stream)
    return job


def crash_after_commit(job, stream):
    """Simulate a crash after the job commits a batch but before Spark records it as complete."""
    process_batch = job.process_batch

    def process_and_crash(batch, batch_id):
        process_batch(batch, batch_id)
        raise RuntimeError("power cut")

    job.process_batch = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.consume(stream)
