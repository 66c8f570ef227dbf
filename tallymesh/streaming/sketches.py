"""Streaming jobs backed by a Count Sketch, so state size is independent of the item count."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, unix_micros

from tallymesh.arguments import require_range
from tallymesh.functions.calendar import utc_hour
from tallymesh.functions.sketch_hashing import Hashing, describe_hashing
from tallymesh.operators.frequencies import filter_valid_items, filter_range
from tallymesh.operators.moments import estimate_f2, running_f2
from tallymesh.operators.sketches import (
    CountSketch,
    merge_cells,
    cell_increments,
    count_sketch,
    estimate_frequencies,
)
from tallymesh.plans.combining import merge_by_key, union_by_name, sum_by_key
from tallymesh.plans.scratch import snapshot
from tallymesh.storage.sketch_archive import SKETCH_SCHEMA
from tallymesh.storage.store import ChangeSet, Table
from tallymesh.streaming.job import StreamJob

SKETCH = Table("sketch", SKETCH_SCHEMA)


def stream_count_sketch(
    stream: DataFrame, left: int, right: int, hashing: Hashing
) -> DataFrame:
    """Return the cells of a running sketch of in-range items (at most depth * width rows)."""
    return count_sketch(filter_range(stream, left, right), hashing).cells


def require_time_order(earliest: int | None, latest_seen: int | None) -> None:
    """Raise if a micro-batch starts before the latest batch time seen (both in microseconds)."""
    if earliest is not None and latest_seen is not None and earliest < latest_seen:
        lag = timedelta(microseconds=latest_seen - earliest)
        raise ValueError(f"batches must arrive in time order, but one is {lag} behind")


class SketchingJob(StreamJob):
    """Base class for jobs that maintain a single cumulative Count Sketch."""

    def __init__(
        self, spark: SparkSession, state_dir: str, hashing: Hashing, **settings: object
    ) -> None:
        self.hashing = hashing
        super().__init__(
            spark, state_dir, hashing=describe_hashing(hashing), **settings
        )

    def sketch(self) -> CountSketch:
        """Return the sketch as of the latest batch."""
        return CountSketch(self.store.read(SKETCH), self.hashing)

    def cells_with(self, items: DataFrame, weight_col: str | None = None) -> DataFrame:
        """Return the stored sketch cells merged with the increments from ``items``."""
        increments = cell_increments(items, self.hashing, weight=weight_col)
        return merge_cells(union_by_name(increments, self.store.read(SKETCH)))


class CountSketchJob(SketchingJob):
    """Publishes the sketch of the items in a range after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        left: int,
        right: int,
        hashing: Hashing,
    ) -> None:
        require_range(left, right)
        self._range = (left, right)
        super().__init__(spark, state_dir, hashing, range=self._range)

    def update(self, batch: DataFrame) -> ChangeSet:
        return ChangeSet(
            replace={SKETCH: self.cells_with(filter_range(batch, *self._range))}
        )


def _get_latest_estimates(history: DataFrame) -> DataFrame:
    return history.groupBy("batch_time").agg(
        F.max("range_items").alias("range_items"),
        max_by("f2_estimate", "range_items").alias("f2_estimate"),
    )


class RunningF2Job(SketchingJob):
    """Records the F2 estimate of a range after each ``batch_time`` of a time-ordered stream.

    A micro-batch may contain many batch times, and one batch time may span several micro-batches.
    """

    _HISTORY = Table(
        "history",
        "batch_time timestamp, range_items long, f2_estimate double",
        _get_latest_estimates,
    )

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        left: int,
        right: int,
        hashing: Hashing,
    ) -> None:
        require_range(left, right)
        self._range = (left, right)
        super().__init__(spark, state_dir, hashing, range=self._range)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("batch_time", "item")

    def update(self, batch: DataFrame) -> ChangeSet:
        micros = unix_micros("batch_time")
        sketches = count_sketch(
            filter_range(batch, *self._range), self.hashing, ["batch_time"]
        )
        new_cells = snapshot(
            sketches.cells, earliest=F.min(micros), latest=F.max(micros)
        )
        if not new_cells.rows:
            return ChangeSet()
        require_time_order(new_cells.stats["earliest"], self.store.facts.get("latest"))
        cells = union_by_name(new_cells.frame, self.sketch().cells)
        estimates = running_f2(cells, "batch_time").filter(
            col("batch_time").isNotNull()
        )
        return ChangeSet(
            add={
                self._HISTORY: estimates.withColumnRenamed("total_items", "range_items")
            },
            replace={SKETCH: merge_cells(cells)},
            facts={"latest": new_cells.stats["latest"]},
        )

    def history(self) -> DataFrame:
        """Return ``batch_time, range_items, f2_estimate`` for each batch with in-range items."""
        return self.store.read(self._HISTORY)


class HourlyF2Job(StreamJob):
    """Maintains a sketch per UTC hour of ``sent_at`` and counts late arrivals separately.

    A row is late if its ``received_at`` is more than ``allowed_delay`` after its ``sent_at``.
    Unlike a watermark, this rule is independent of processing order and drops no rows.
    """

    _HOUR = ("hour_start",)
    _CELLS = Table(
        "cells",
        f"hour_start timestamp, {SKETCH_SCHEMA}",
        partial(merge_cells, by=_HOUR),
    )
    _LATE = Table(
        "late", "hour_start timestamp, late_items long", partial(sum_by_key, _HOUR)
    )

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        hashing: Hashing,
        allowed_delay: timedelta,
    ) -> None:
        self._hashing = hashing
        self._delay = allowed_delay // timedelta(microseconds=1)
        super().__init__(
            spark, state_dir, hashing=describe_hashing(hashing), delay=self._delay
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = unix_micros("received_at") - unix_micros("sent_at") > self._delay
        return filter_valid_items(stream, ["sent_at"]).select(
            "item", utc_hour("sent_at").alias("hour_start"), is_late.alias("is_late")
        )

    def update(self, batch: DataFrame) -> ChangeSet:
        on_time_cells = cell_increments(
            batch.filter("not is_late"), self._hashing, self._HOUR
        )
        late_rows = batch.filter("is_late").withColumn("late_items", lit(1))
        return ChangeSet(add={self._CELLS: on_time_cells, self._LATE: late_rows})

    def hours(self) -> DataFrame:
        """Return ``hour_start, on_time_items, late_items, f2_estimate``. F2 excludes late rows."""
        sketches = CountSketch(self.store.read(self._CELLS), self._hashing, self._HOUR)
        on_time_stats = estimate_f2(sketches).withColumnRenamed(
            "total_items", "on_time_items"
        )
        count_cols = ["on_time_items", "late_items"]
        hourly_stats = merge_by_key(
            self._HOUR, on_time_stats, self.store.read(self._LATE)
        )
        return hourly_stats.fillna(0, count_cols).select(
            *self._HOUR, *count_cols, "f2_estimate"
        )


class HeavyHittersJob(SketchingJob):
    """Finds items making up at least ``min_share`` of a stream, in one pass with bounded state.

    No exact counts are stored. After each batch, its items and the previous candidates are retained
    if their estimated share is at least ``min_share / 2``. A final heavy hitter has met the
    threshold ever since its last occurrence, so row order does not matter. Only the candidates are
    shuffled. The sketch width should be at least ``30 / min_share``.
    """

    _CANDIDATES = Table("candidates", "item long, est_freq long")

    def __init__(
        self, spark: SparkSession, state_dir: str, hashing: Hashing, min_share: float
    ) -> None:
        if not 1e-6 <= min_share <= 1:
            raise ValueError(f"min_share must lie in [0.000001, 1], got {min_share}")
        self._min_share = min_share
        super().__init__(spark, state_dir, hashing, min_share=min_share)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("item")

    def update(self, batch: DataFrame) -> ChangeSet:
        cells = snapshot(self.cells_with(batch), hits=F.sum("hits"))
        total_items = (cells.stats["hits"] or 0) // self.hashing.depth
        probe_items = union_by_name(batch, self.candidates().select("item"))
        estimates = estimate_frequencies(
            CountSketch(cells.frame, self.hashing), probe_items
        )
        frequent = estimates.filter(
            col("est_freq") >= self._min_share / 2 * total_items
        ).distinct()
        max_candidates = math.ceil(2 / self._min_share)
        candidates = frequent.orderBy(desc("est_freq"), "item").limit(max_candidates)
        tables = {self._CANDIDATES: candidates, SKETCH: cells.frame}
        return ChangeSet(replace=tables, facts={"items": total_items})

    def candidates(self) -> DataFrame:
        """Return ``item, est_freq`` for the tracked candidates (at most ``2 / min_share``)."""
        return self.store.read(self._CANDIDATES)

    def heavy_hitters(self) -> DataFrame:
        """Return ``item, est_freq, total_items`` for items estimated to reach ``min_share``."""
        total_items = self.store.facts.get("items", 0)
        heavy_hitters = self.candidates().filter(
            col("est_freq") >= self._min_share * total_items
        )
        return heavy_hitters.withColumn("total_items", lit(total_items).cast("long"))
