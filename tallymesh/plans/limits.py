"""Size thresholds for choosing execution plans. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymesh.arguments import require_non_negative, require_positive

BROADCAST_ROWS = "spark.tallymesh.broadcastRows"
HOT_KEY_ROWS = "spark.tallymesh.hotKeyRows"
TASK_ROWS = "spark.tallymesh.taskRows"


@dataclass(frozen=True)
class Limits:
    """Size limits configured for a Spark session.

    Attributes:
        broadcast_rows: Maximum rows in a broadcast table, assuming a few narrow columns.
        hot_key_rows: Row count above which a key is split across several tasks.
        task_rows: Maximum rows a task holds in memory or reads from an archive at once.
        partitions: The session's number of shuffle partitions.
    """

    broadcast_rows: int
    hot_key_rows: int
    task_rows: int
    partitions: int

    def __post_init__(self) -> None:
        require_non_negative(broadcastRows=self.broadcast_rows)
        require_positive(hotKeyRows=self.hot_key_rows, taskRows=self.task_rows)

    @classmethod
    def of(cls, df: DataFrame) -> "Limits":
        """Read the limits from the Spark session of ``df``."""
        get_conf = df.sparkSession.conf.get
        return cls(
            broadcast_rows=int(get_conf(BROADCAST_ROWS, "1000000")),
            hot_key_rows=int(get_conf(HOT_KEY_ROWS, "50000")),
            task_rows=int(get_conf(TASK_ROWS, "1000000")),
            partitions=int(get_conf("spark.sql.shuffle.partitions")),
        )

    @property
    def batch_rows(self) -> int:
        """Micro-batch row count that fills every partition without exceeding ``task_rows``."""
        return self.task_rows * self.partitions

    def tasks_for(self, rows: int) -> int:
        """Return a partition count for heavy work: the session's, or fewer for small inputs."""
        return min(self.partitions, rows // self.hot_key_rows + 1)

    def tasks_to_hold(self, rows: int) -> int:
        """Return a partition count that fits ``rows`` in memory. It may exceed the session's."""
        return max(self.tasks_for(rows), -(-rows // self.task_rows))
