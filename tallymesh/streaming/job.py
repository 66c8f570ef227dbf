"""Shared streaming infrastructure: run a query and commit each micro-batch exactly once."""

import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymesh.plans.scratch import temporary_snapshots
from tallymesh.sources.archives import Archive
from tallymesh.storage import files
from tallymesh.storage.store import ChangeSet, Store

_POLL_SECONDS = 0.1


def run_stream(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    timeout: float | None = None,
    should_stop: Callable[[], bool] = lambda: False,
    is_busy: Callable[[], bool] = lambda: False,
) -> None:
    """Run a streaming query from its checkpoint, and re-raise any error that terminates it.

    Without a trigger ``interval``, the query processes the available data and returns. With one,
    such as ``"1 second"``, it keeps running. In both cases it stops once ``should_stop`` returns
    true or ``timeout`` seconds have elapsed, but not while the sink ``is_busy`` with a batch.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    deadline = math.inf if timeout is None else time.monotonic() + timeout
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if (should_stop() or time.monotonic() >= deadline) and not is_busy():
                break
    finally:
        query.stop()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results under ``state_dir``.

    Spark may replay a micro-batch after a failure. Each commit to the store records its batch ID,
    so batches that were already committed are skipped. State saved by a different job type or
    with different ``settings`` is rejected.

    Attributes:
        caches_batches: Whether to cache each batch. Worthwhile when a batch is expensive to
            compute and ``update`` reads it multiple times.
    """

    caches_batches = False

    def __init__(self, spark: SparkSession, state_dir: str, **settings: Any) -> None:
        self.spark = spark
        self.store = Store(spark, state_dir, {"job": type(self).__name__, **settings})
        self._busy = threading.Lock()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations; the output is passed to ``update``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame) -> ChangeSet:
        """Return the changes to commit for one micro-batch."""

    @property
    def is_finished(self) -> bool:
        """Whether the job has consumed all the input it needs."""
        return self.store.facts.get("finished", False)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it was already applied or the job is finished."""
        if batch_id > self.store.facts.get("batch_id", -1) and not self.is_finished:
            with self._busy, temporary_snapshots(), ExitStack() as cleanup:
                if self.caches_batches:
                    cleanup.callback(batch_df.persist().unpersist)
                change_set = self.update(batch_df)
                self.store.commit(
                    replace(
                        change_set, facts={**change_set.facts, "batch_id": batch_id}
                    )
                )

    def _writer(self, source: DataFrame | Archive) -> DataStreamWriter:
        if not isinstance(source, Archive):
            return self.transform(source).writeStream.foreachBatch(self.process_batch)

        def process_slice(notice_df: DataFrame, batch_id: int) -> None:
            self.process_batch(self.transform(source.rows_of(notice_df)), batch_id)

        return source.notices(f"{self.store.path}/slices").writeStream.foreachBatch(
            process_slice
        )

    def consume(
        self,
        source: DataFrame | Archive,
        interval: str | None = None,
        timeout: float | None = None,
    ) -> Self:
        """Consume a stream or an archive, resuming from the checkpoint; see ``run_stream``."""
        checkpoint_dir = f"{self.store.path}/checkpoint"
        if "batch_id" in self.store.facts and not files.exists(
            self.spark, checkpoint_dir
        ):
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone, so it is unknown what has been read"
            )
        if not self.is_finished:
            writer = self._writer(source)
            run_stream(
                writer,
                checkpoint_dir,
                interval,
                timeout,
                lambda: self.is_finished,
                self._busy.locked,
            )
        return self
