"""Tuning settings read from the Spark session. They affect how work is partitioned but never change exact results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Row count above which a key is considered hot and split across tasks.
HOT_KEY_ROWS = Setting("spark.kithgraph.hotKeyRows", 20_000)

# Upper bound on the average number of ids per friend list block.
BLOCK_IDS = Setting("spark.kithgraph.blockIds", 256)

# Degree above which friend suggestions skip a user during traversal and add their contribution afterwards. Legacy
# reports exclude users with more entries than this from their buckets.
POPULAR_DEGREE = Setting("spark.kithgraph.popularDegree", 4_096)

# Target number of edges per task in an iterative graph job.
TASK_EDGES = Setting("spark.kithgraph.taskEdges", 8_000_000)

# Maximum size at which an iterative graph job broadcasts its per-user values instead of shuffling them.
BROADCAST_BYTES = Setting("spark.kithgraph.broadcastBytes", 64 * 2**20)

# Target bytes received per block of users in each iteration of a graph job.
MESSAGE_BYTES = Setting("spark.kithgraph.messageBytes", 256 * 2**20)

# Number of a stored table's directories merged in each compaction.
COMPACT_AFTER = Setting("spark.kithgraph.compactAfter", 16)

# Rows per bucket of a stored table: roughly what a point lookup reads from each of its directories.
BUCKET_ROWS = Setting("spark.kithgraph.bucketRows", 250_000)

# Built-in Spark settings tuned for graph workloads.
GRAPH_TUNING = {
    # Ids compress to a few bytes but fan out heavily, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use a shuffled hash join when every lookup-side partition is small, to avoid sorting rows with large arrays.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed partitions in which no single key is hot enough to be salted.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches are copied several times off-heap, and idle Python workers do not release that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_tuned_sessions: WeakSet[SparkSession] = WeakSet()
_writer_counts: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_writers_lock = Lock()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def apply_graph_tuning(spark: SparkSession) -> None:
    """Apply ``GRAPH_TUNING`` once per session, without overriding explicit settings. The changes are not reverted."""
    if spark not in _tuned_sessions:
        for key, value in filter_unset_settings(spark, GRAPH_TUNING).items():
            spark.conf.set(key, value)
        _tuned_sessions.add(spark)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files as soon as it finishes, unless cleanup is explicitly configured.

    The setting is temporary because the caller's RDDs and iterators outlive their queries. It is reference-counted
    across concurrent writes: the first enables it and the last unsets it.
    """
    with _writers_lock:
        manages_cleanup = (
            spark in _writer_counts or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        )
        if manages_cleanup:
            _writer_counts[spark] = _writer_counts.get(spark, 0) + 1
            spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        with _writers_lock:
            if manages_cleanup and _writer_counts[spark] > 1:
                _writer_counts[spark] -= 1
            elif manages_cleanup:
                del _writer_counts[spark]
                spark.conf.unset(SHUFFLE_CLEANUP)
