"""Base for streaming jobs: a file source, a checkpoint, and stored tables that commit one version per micro-batch.

Late events are never dropped, so no job sets a watermark. A batch reads the tables as of the previous version
and writes each table at most once. When Spark retries a batch after a restart, missing commits are written with
the same rows and completed commits are skipped, which gives exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithgraph.plans.scratch import Snapshot, scratch_scope
from kithgraph.settings import overridden, filter_unset_settings
from kithgraph.sources.files import pin_parameters
from kithgraph.sources.stored import StoredTable

# State never expires, so keep it on disk instead of the heap. Each default applies only if unset in the session.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on start, so queries with different overrides must not start concurrently.
_START_LOCK = Lock()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Drop redelivered rows from a stream. Rows with equal ``keys`` must be exact duplicates.

    Spark's streaming deduplication shuffles all duplicates of a key to one task, so deduplicate map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``store_dir``. Reusing the directory resumes the job.

    ``parameters`` are the job arguments that the stored state depends on.
    """

    file_format = "parquet"
    schema: str

    def __init__(self, spark: SparkSession, store_dir: str, **parameters: object):
        pin_parameters(spark, store_dir, job=type(self).__name__, **parameters)
        self.spark = spark
        self.store_dir = str(store_dir)

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        found_by: Sequence[str] = (),
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.store_dir}/{name}", schema, keys, found_by=found_by
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query over the files in ``input_dir``.

        With a trigger ``interval`` such as "1 minute", the query runs indefinitely. Otherwise it processes the
        available files and stops. Spark fixes ``state_partitions`` on the first start, defaulting to the number
        of shuffle partitions.
        """
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.prepare(reader.load(str(input_dir)))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store_dir}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _START_LOCK, overridden(
            self.spark,
            filter_unset_settings(self.spark, _STATE_STORE_DEFAULTS) | overrides,
        ):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, input_dir: str, **start_options: int) -> DataFrame:
        """Process the files that are new since the last run, then return the result. See :meth:`start`."""
        self.start(input_dir, **start_options).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once. Read it back in the job's own session,
        # because the stream's cloned session has adaptive query execution disabled.
        with scratch_scope(self.spark):
            snapshot = Snapshot(batch)
            if snapshot.count:
                self.apply(
                    self.spark.read.schema(batch.schema).parquet(snapshot.path),
                    batch_id + 1,
                )
