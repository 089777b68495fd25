"""Scratch tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, protects it from executor loss, and gives the optimizer accurate
size statistics for downstream joins. All tables live in a unique per-process directory that is deleted when Spark
exits, so any DataFrame built on scratch tables must be saved before then.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kithgraph.sources.files import hadoop_path, delete_owned_dir, write_new

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_dirs: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_run_dir(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    if root not in _run_dirs:
        run_dir = f"{root.rstrip('/')}/kithgraph-{uuid.uuid4().hex}"
        fs, path = hadoop_path(spark, run_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _run_dirs[root] = run_dir
    return _run_dirs[root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_scope.get() or _get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so they do not accumulate in long runs."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        delete_owned_dir(spark, scope_dir)


class Snapshot:
    """A DataFrame materialized to a scratch table.

    ``count`` and the named aggregates in ``metrics`` are observed during the write, so iterative algorithms can
    check for convergence without an extra Spark job.
    """

    write_options: Mapping[str, str] | None = None

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        self.path = scratch_path(spark, "table")
        observation = Observation()
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        observed = rows.observe(observation, expr("count(1) AS count"), *aggregates)
        write_new(observed, self.path, options=self.write_options)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        self.metrics = observation.get
        self.count: int = self.metrics.pop("count")

    @classmethod
    def distilled(
        cls, spark: SparkSession, build_df: Callable[[], DataFrame]
    ) -> Snapshot:
        """Like :func:`materialize_and_clean_up`, but return a snapshot that can be discarded later."""
        outer_context = copy_context()
        with scratch_scope(spark):
            return outer_context.run(cls, build_df())

    def discard(self) -> None:
        """Delete the scratch table. Call this only once nothing will read it again."""
        delete_owned_dir(self.rows.sparkSession, self.path)

    def replace(self, rows: DataFrame, **metrics: Column) -> Snapshot:
        """Materialize the next iteration's state, which may depend on this snapshot, then discard this one."""
        next_snapshot = type(self)(rows, **metrics)
        self.discard()
        return next_snapshot


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so downstream steps do not recompute it."""
    return Snapshot(rows).rows


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        result = build_df()
        write_new(result, path)
    return spark.read.schema(result.schema).parquet(path)


def union_snapshots(snapshots: list[Snapshot]) -> DataFrame:
    """Union snapshots that share a schema, using a single Parquet scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snapshot.path for snapshot in snapshots)
    )
