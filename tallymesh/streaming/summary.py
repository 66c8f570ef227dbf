"""Summarise a text stream of integers up to a threshold as counts, frequencies and a sketch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    when,
)

from tallymesh.arguments import (
    LONG_MAX,
    require_choice,
    require_non_negative,
    require_range,
)
from tallymesh.functions.arithmetic import arrival_order_key
from tallymesh.functions.sketch_hashing import Hashing
from tallymesh.operators.frequencies import filter_range, in_range
from tallymesh.plans.combining import union_by_name, sum_by_key
from tallymesh.plans.ranking import with_row_number
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join
from tallymesh.sources.text import parse_item_lines
from tallymesh.storage.store import ChangeSet, Table
from tallymesh.streaming.ingest import QUARANTINE, get_malformed_lines
from tallymesh.streaming.sketches import SKETCH, SketchingJob, require_time_order


def _merge_ledger(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_time").agg(
        *(F.sum(name).alias(name) for name in ("batch_items", "batch_range_items")),
        *(F.max(name).alias(name) for name in ("total_items", "range_items")),
    )


def _merge_frequencies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in ("freq", "shed_freq")),
        F.min("first_seen").alias("first_seen"),
    )


LEDGER = Table(
    "ledger",
    "batch_time timestamp, batch_items long, batch_range_items long, "
    "total_items long, range_items long",
    _merge_ledger,
)
FREQUENCIES = Table(
    "frequencies",
    "item long, freq long, shed_freq long, first_seen decimal(38, 0)",
    _merge_frequencies,
)

# State carried to the next micro-batch: the latest admitted batch time in microseconds, the number
# of in-range items counted against that batch's cap, and the running totals.
_PROGRESS_KEYS = ("latest", "latest_used", "total_items", "range_items")

_IS_BURST = "admitted AND offered > batch_range_items"


def _to_frequency_increments(items: DataFrame, is_within_cap: Column) -> DataFrame:
    return items.select(
        "item",
        is_within_cap.cast("int").alias("freq"),
        (~is_within_cap).cast("int").alias("shed_freq"),
        arrival_order_key("batch_time", "line_id").alias("first_seen"),
    )


def _assign_file_batch_times(lines: DataFrame) -> DataFrame:
    """Assign each file in a micro-batch a batch time, one microsecond apart in sorted order."""
    sorted_files = sorted(row.file for row in lines.select("file").distinct().collect())
    offset = array_position(lit(sorted_files).cast("array<string>"), col("file"))
    return lines.withColumn(
        "batch_time", timestamp_micros(unix_micros("batch_time") + offset)
    )


class SummaryJob(SketchingJob):
    """Maintains a batch ledger, plus exact and sketched frequencies of the items in a range.

    The stream has a text column ``line``. If it also has ``batch_time`` and ``line_id``, those
    define its batches and their order, regardless of micro-batch boundaries. For a text file
    source, each file is a batch, oldest first. Otherwise each micro-batch is a batch.

    Args:
        threshold: A batch is admitted in full if fewer than this many items, in range or not,
            precede it. After that the job stops automatically. ``None`` admits all batches.
        batch_cap: Maximum number of in-range items used per batch, in arrival order. The rest
            are counted as ``shed_freq``. ``None`` disables the cap.
        on_error: How to handle malformed lines in admitted batches: ``"fail"`` or ``"quarantine"``.
    """

    caches_batches = True

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        left: int,
        right: int,
        hashing: Hashing,
        threshold: int | None = None,
        batch_cap: int | None = None,
        on_error: str = "fail",
    ) -> None:
        self._range = (left, right)
        self._threshold = LONG_MAX if threshold is None else threshold
        self._cap = LONG_MAX if batch_cap is None else batch_cap
        self._on_error = on_error
        require_range(left, right)
        require_non_negative(threshold=self._threshold, batch_cap=self._cap)
        require_choice(("fail", "quarantine"), on_error=on_error)
        super().__init__(
            spark,
            state_dir,
            hashing,
            range=self._range,
            threshold=threshold,
            batch_cap=batch_cap,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        if "batch_time" in stream.columns:
            return parse_item_lines(stream.select("batch_time", "line_id", "line"))
        # In a streaming query this is the micro-batch timestamp, which is stable across restarts.
        now = current_timestamp().alias("batch_time")
        return parse_item_lines(
            stream.select(now, *{"file", "line"}.intersection(stream.columns))
        )

    def _room(self) -> Column:
        """Return a batch's remaining in-range capacity; the latest batch may be partly filled."""
        facts = self.store.facts
        is_latest_batch = unix_micros("batch_time") == lit(facts.get("latest"))
        return self._cap - when(is_latest_batch, facts.get("latest_used", 0)).otherwise(
            0
        )

    def _admit(self, lines: DataFrame) -> Snapshot:
        """Build the ledger rows for a micro-batch, with statistics on the ``admitted`` ones."""
        micros = unix_micros("batch_time")
        # This unpartitioned window only sees one row per batch time of a bounded micro-batch.
        window = Window.orderBy("batch_time")
        is_under_threshold = col("total_items") - col("batch_items") < self._threshold
        is_continuation = micros.eqNullSafe(self.store.facts.get("latest"))
        batches = (
            lines.groupBy("batch_time")
            .agg(
                count("item").alias("batch_items"),
                count_if(in_range(*self._range)).alias("offered"),
                count("malformed").alias("malformed"),
            )
            .withColumn("batch_range_items", least("offered", self._room()))
            .withColumn(
                "total_items", F.sum("batch_items").over(window) + self.total_items
            )
            .withColumn(
                "range_items",
                F.sum("batch_range_items").over(window) + self.range_items,
            )
            .withColumn("admitted", is_under_threshold | is_continuation)
        )
        is_admitted = col("admitted")
        used_capacity = self._cap - self._room() + col("batch_range_items")
        return snapshot(
            batches,
            earliest=F.min(micros),
            refused=count_if(~is_admitted),
            malformed=count_if(is_admitted & (col("malformed") > 0)),
            bursts=count_if(expr(_IS_BURST)),
            offered=F.sum("offered"),
            largest=F.max("offered"),
            latest=F.max(when(is_admitted, micros)),
            latest_used=max_by(used_capacity, when(is_admitted, micros)),
            total_items=F.max(when(is_admitted, col("total_items"))),
            range_items=F.max(when(is_admitted, col("range_items"))),
        )

    def _count(self, lines: DataFrame, batches: Snapshot) -> DataFrame:
        """Compute ``FREQUENCIES`` increments for admitted lines, ranking only over-cap batches."""
        items = filter_range(lines, *self._range).select(
            "batch_time", "line_id", "item"
        )
        stats, keys = batches.stats, ["batch_time"]
        if not stats["bursts"]:
            return _to_frequency_increments(items, lit(True))

        bursts = Sized(batches.frame.filter(_IS_BURST), stats["bursts"])
        hot_keys = HotKeys.among(
            batches.frame, keys, "offered", stats["largest"], stats["offered"]
        )
        within_cap, over_cap = (
            skew_aware_join(items, bursts, keys, how, hot_keys)
            for how in ("anti", "semi")
        )
        ranked = with_row_number(over_cap, keys, "line_id", "position", hot_keys)
        increments = union_by_name(
            _to_frequency_increments(within_cap, lit(True)),
            _to_frequency_increments(ranked, col("position") <= self._room()),
        )
        # Snapshot these rows as they feed two tables. Recounting is cheap, but re-ranking is not.
        return snapshot(_merge_frequencies(increments)).frame

    def update(self, batch: DataFrame) -> ChangeSet:
        has_complete_batches = "line_id" not in batch.columns
        if has_complete_batches:
            batch = batch.withColumn("line_id", monotonically_increasing_id())
        if "file" in batch.columns:
            batch = _assign_file_batch_times(batch)
        batches = self._admit(batch)
        stats = batches.stats
        require_time_order(stats["earliest"], self.store.facts.get("latest"))
        if stats["latest"] is None:
            return ChangeSet(facts={"finished": stats["refused"] > 0})

        admitted_lines = batch.filter(unix_micros("batch_time") <= stats["latest"])
        additions = {LEDGER: batches.frame.filter("admitted and batch_items > 0")}
        if stats["malformed"]:
            additions[QUARANTINE] = malformed = get_malformed_lines(admitted_lines)
            if self._on_error == "fail":
                raise ValueError(
                    f"malformed line in the stream: {malformed.first().line!r}"
                )
        additions[FREQUENCIES] = self._count(admitted_lines, batches)

        facts = {name: stats[name] for name in _PROGRESS_KEYS}
        # A recorded batch may span micro-batches, so it is only complete once a later one arrives.
        reached_threshold = (
            has_complete_batches and facts["total_items"] >= self._threshold
        )
        facts["finished"] = reached_threshold or stats["refused"] > 0
        freqs = sum_by_key(["item"], additions[FREQUENCIES].select("item", "freq"))
        return ChangeSet(additions, {SKETCH: self.cells_with(freqs, "freq")}, facts)

    @property
    def total_items(self) -> int:
        """The number of admitted items."""
        return self.store.facts.get("total_items", 0)

    @property
    def range_items(self) -> int:
        """The number of admitted in-range items, excluding those over the batch cap."""
        return self.store.facts.get("range_items", 0)

    def ledger(self) -> DataFrame:
        """Return counts and running totals for each admitted batch with at least one item."""
        return self.store.read(LEDGER)

    def frequencies(self) -> DataFrame:
        """Return ``item, freq, shed_freq, first_seen`` for the admitted in-range items."""
        return self.store.read(FREQUENCIES)

    def quarantine(self) -> DataFrame:
        """Return ``line_id, batch_time, line`` for the malformed lines in admitted batches."""
        return self.store.read(QUARANTINE)


def consume_until(
    lines: DataFrame,
    left: int,
    right: int,
    hashing: Hashing,
    threshold: int,
    state_dir: str,
    batch_cap: int | None = None,
    on_error: str = "fail",
    interval: str | None = None,
    timeout: float | None = None,
) -> SummaryJob:
    """Run a ``SummaryJob`` until the threshold, end of stream or timeout, and return the job."""
    job = SummaryJob(
        lines.sparkSession,
        state_dir,
        left,
        right,
        hashing,
        threshold,
        batch_cap,
        on_error,
    )
    return job.consume(lines, interval, timeout)
