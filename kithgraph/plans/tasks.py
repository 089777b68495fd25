"""Task sizing and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kithgraph.settings import TASK_EDGES

# Below this row count, task startup overhead exceeds processing time.
_MIN_ROWS_PER_TASK = 25_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that saturates the cluster, avoids tiny tasks, and keeps each within ``TASK_EDGES`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(row_count / TASK_EDGES.get(spark)))


@contextmanager
def meanwhile(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> Iterator[Future[DataFrame]]:
    """Run ``steps`` in a background thread, so two loops of small jobs can use each other's idle cores.

    The thread inherits the caller's job group and scratch scope. Exiting the block waits for it to finish.
    """
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(steps))
