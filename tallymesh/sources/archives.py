"""Backfills: replay a stored log through streaming jobs, in order and without copying it."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallymesh.arguments import require_positive
from tallymesh.plans.limits import Limits
from tallymesh.sources.streams import read_line_stream
from tallymesh.storage import files

DEFAULT_LOADS = 2

_SAMPLE_ROWS_PER_SLICE = 1000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)

Bound = Sequence[int | str]


@dataclass(frozen=True)
class Archive:
    """A stored table that a streaming job reads one slice per micro-batch.

    Spark streams and checkpoints only notices: small marker files with the bounds of each slice.
    The rows are read in place, using a filter that skips other files and row groups if the table
    is roughly sorted by ``order``. The table must not change between runs of the same job.

    Attributes:
        order: Non-null columns that define the row order.
        batch_rows: Approximate maximum rows per slice; defaults to ``taskRows`` per shuffle
            partition. Even a small table has two slices, so a job always carries state across
            micro-batches.
        slices: Maximum number of slices to emit, used to end a run early.
    """

    table: DataFrame
    order: Sequence[str]
    batch_rows: int | None = None
    slices: int | None = None

    @classmethod
    def in_file_order(
        cls, table: DataFrame, batch_rows: int | None = None
    ) -> "Archive":
        """Create an archive from a direct Parquet scan, for jobs that do not depend on order."""
        order_cols = {
            "_file": col("_metadata.file_path"),
            "_index": col("_metadata.row_index"),
        }
        return cls(table.withColumns(order_cols), list(order_cols), batch_rows)

    def first(self, num_slices: int) -> "Archive":
        """Return a copy of this archive limited to the first ``num_slices`` slices."""
        return replace(self, slices=num_slices)

    def _is_time(self, col_name: str) -> bool:
        return dict(self.table.dtypes)[col_name] == "timestamp"

    def _bounds(self) -> list[Bound | None]:
        """Compute slice boundaries from sampled quantiles; ``None`` marks an unbounded end."""
        row_count = self.table.count()
        batch_rows = self.batch_rows or Limits.of(self.table).batch_rows
        num_slices = max(DEFAULT_LOADS, math.ceil(row_count / batch_rows))
        order_cols = (
            (unix_micros(c) if self._is_time(c) else col(c)).alias(c)
            for c in self.order
        )
        fraction = min(1.0, num_slices * _SAMPLE_ROWS_PER_SLICE / max(row_count, 1))
        sample_df = self.table.select(*order_cols).sample(fraction, seed=0)
        partitioned_df = sample_df.repartitionByRange(num_slices, *self.order)
        starts = (
            partitioned_df.groupBy(spark_partition_id())
            .agg(F.min(struct(*self.order)))
            .collect()
        )
        return (
            [None, *sorted(tuple(start) for _, start in starts)[1:], None]
            if row_count
            else []
        )

    def _from(self, bound: Bound) -> Column:
        """Build a ``row >= bound`` filter, expanded per column for Parquet predicate pushdown."""
        predicate = lit(True)
        for name, raw_value in reversed(list(zip(self.order, bound, strict=True))):
            value = (
                timestamp_micros(lit(raw_value))
                if self._is_time(name)
                else lit(raw_value)
            )
            predicate = (col(name) > value) | ((col(name) == value) & predicate)
        return predicate

    def notices(self, directory: str) -> DataFrame:
        """Stream one notice per slice. The first call saves the bounds in ``directory`` for reuse."""
        spark = self.table.sparkSession
        bounds_path = f"{directory}/bounds.json"
        if not files.exists(spark, bounds_path):
            files.write_text_atomically(spark, bounds_path, json.dumps(self._bounds()))
        slices = list(pairwise(json.loads(files.read_text(spark, bounds_path))))
        for slice_number, bounds in enumerate(slices[: self.slices], 1):
            path = f"{directory}/{slice_number:09d}.slice"
            if not files.exists(spark, path):
                files.write_text_atomically(spark, path, json.dumps(bounds))
            files.set_stream_order(spark, path, slice_number)
        return read_line_stream(spark, f"{directory}/*.slice", files_per_batch=1)

    def rows_of(self, notice_df: DataFrame) -> DataFrame:
        """Return the rows of the slice described by a micro-batch of ``notices``."""
        ((line,),) = notice_df.select("line").collect()
        start, end = json.loads(line)
        df = self.table.filter(self._from(start)) if start else self.table
        return df.filter(~self._from(end)) if end else df


def split_loads_by_time(
    df: DataFrame,
    time_col: str,
    loads: int = DEFAULT_LOADS,
    unit: timedelta = _MICROSECOND,
) -> dict[str, DataFrame]:
    """Split a log into at most ``loads`` consecutive time ranges aligned to ``unit``.

    The loads are keyed by time range, have roughly equal row counts and together cover every row.
    ``time_col`` must not contain nulls.
    """
    require_positive(loads=loads)
    time_micros = unix_micros(time_col)
    quantiles_expr = percentile_approx(time_micros, [i / loads for i in range(loads)])
    ((min_micros, quantiles, max_micros, null_count),) = df.agg(
        F.min(time_micros),
        quantiles_expr,
        F.max(time_micros),
        count_if(time_micros.isNull()),
    ).collect()
    if null_count:
        raise ValueError(f"{null_count} rows have no {time_col}")
    if min_micros is None:
        return {}
    starts = {micros * _MICROSECOND // unit for micros in (min_micros, *quantiles[1:])}
    bounds = [
        _EPOCH + offset * unit
        for offset in (*sorted(starts), max_micros * _MICROSECOND // unit + 1)
    ]
    return {
        f"{start.isoformat()}/{end.isoformat()}": df.filter(
            (df[time_col] >= start) & (df[time_col] < end)
        )
        for start, end in pairwise(bounds)
    }
