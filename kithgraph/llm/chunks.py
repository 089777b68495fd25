"""Compute corpus-wide word n-gram statistics without shuffling one row per n-gram.

A corpus has about as many n-grams as words, so grouping and joining on them would shuffle many times its size. Instead,
texts are packed into chunks of bounded size. Each chunk sends its distinct n-gram hashes, as arrays, to hash buckets.
Each bucket aggregates them and responds only for repeated hashes. The chunk is then read again and cogrouped with its
responses. Positions are never shuffled, and even a hash that occurs in every document is sent only once per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from kithgraph.functions.arrays import lookup_sorted, owners, run_offsets, unpacked
from kithgraph.llm.exchange import (
    BUNDLE_SCHEMA,
    MESSAGE_SCHEMA,
    RelayCombiner,
    KeyAggregator,
    aggregate_by_key,
    build_requests,
)
from kithgraph.llm.texts import iter_batch_slices
from kithgraph.plans.scratch import Snapshot
from kithgraph.settings import Setting

# Target chunk size, unless Spark's Arrow batches are smaller. A task needs about 20x this much memory per chunk.
CHUNK_BYTES = Setting("spark.kithgraph.llm.chunkBytes", 4 * 2**20)

# Maximum bucket count for direct requests, which keeps messages at about 40 hashes or more. Above it, relays are used.
DIRECT_BUCKETS = Setting("spark.kithgraph.llm.directBuckets", 2**14)

CHUNK_SCHEMA = "payload binary, size bigint"
_LOW_32_BITS_MASK = 2**32 - 1
_COUNT = KeyAggregator(
    np.uint32, np.uint16, np.uint32, np.add, lambda total, _: total > 1
)
_MINIMUM = KeyAggregator(np.uint64, np.int64, np.int64, np.minimum, np.less)

LookupFn = Callable[[np.ndarray], np.ndarray]


def serialize_chunk(rows: pa.Table) -> pa.Table:
    """Serialize and compress ``rows`` into a single ``CHUNK_SCHEMA`` row. Empty input returns an empty table."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return pa.table({"payload": [sink.getvalue().to_pybytes()], "size": [rows.nbytes]})[
        : len(rows)
    ]


def _deserialize_chunk(chunk_id: int, payload: pa.Scalar) -> pa.Table:
    rows = pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    if "home" in rows.column_names:
        return rows
    return rows.append_column("home", pa.repeat(chunk_id, len(rows))).append_column(
        "row", pa.array(np.arange(len(rows)))
    )


class ChunkStore:
    """Rows with a ``text`` column, persisted to shared storage as numbered chunks so that retries read the same data.

    Rows are read with their source chunk ID (``home``) and index in that chunk (``row``). Derived rows may keep both.
    """

    def __init__(self, chunks: DataFrame):
        self._stored = Snapshot(
            chunks.withColumn("chunk", monotonically_increasing_id()),
            size=F.sum("size"),
        )

    @classmethod
    def pack(cls, df: DataFrame) -> ChunkStore:
        """Pack rows into chunks within each partition. Chunks are not keyed, so key skew cannot make one oversized."""
        chunk_bytes = CHUNK_BYTES.get(df.sparkSession)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Spark's batches slightly exceed its own size limit, so allow some slack to avoid a tiny extra chunk.
                for batch_slice in iter_batch_slices(
                    batch["text"], chunk_bytes + chunk_bytes // 8
                ):
                    yield from serialize_chunk(
                        pa.table(batch[batch_slice])
                    ).to_batches()

        return cls(df.mapInArrow(pack_partition, CHUNK_SCHEMA))

    def __bool__(self) -> bool:
        return self._stored.count > 0

    def discard(self) -> None:
        self._stored.discard()

    def with_messages(
        self,
        messages: DataFrame,
        process_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup chunks with ``messages`` on ``chunk`` and apply ``process_fn(rows, messages)`` to each group."""

        def process_chunk(chunk: pa.Table, chunk_messages: pa.Table) -> pa.Table:
            return process_fn(
                _deserialize_chunk(chunk["chunk"][0].as_py(), chunk["payload"][0]),
                chunk_messages,
            )

        return (
            self._stored.rows.groupBy("chunk")
            .cogroup(messages.groupBy("chunk"))
            .applyInArrow(process_chunk, schema)
        )

    def with_counts(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        process_fn: Callable[[pa.Table, LookupFn], pa.Table],
        schema: str,
        hashes_per_word: float = 1.0,
    ) -> DataFrame:
        """Count the hashes from ``hash_fn`` across all chunks, then apply ``process_fn(rows, lookup)`` to each chunk.

        Hashes are truncated to 32 bits within a bucket. Counts are therefore never underestimated, are overestimated
        for about one hash in 5,000, and are consistent across chunks.
        """
        bucket_count = self._bucket_count(hashes_per_word)

        def to_bucketed_keys(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> 32) * bucket_count >> 32 << 32) | (
                hashes & _LOW_32_BITS_MASK
            )

        def build_chunk_requests(chunk_id: int, rows: pa.Table) -> pa.Table:
            sorted_keys = np.sort(to_bucketed_keys(hash_fn(rows)))
            runs = run_offsets(sorted_keys)
            distinct_keys = sorted_keys[runs[:-1]]
            counts = np.minimum(np.diff(runs), 2**16 - 1).astype(np.uint16)
            return build_requests(
                chunk_id,
                distinct_keys >> 32,
                keys=distinct_keys.astype(np.uint32),
                values=counts,
            )

        def build_lookup(responses: pa.Table) -> LookupFn:
            responses = responses.sort_by("bucket")
            (keys, offsets), (totals, _) = unpacked(
                responses["keys"], np.uint32
            ), unpacked(responses["values"], np.uint32)
            repeated_keys = (
                responses["bucket"].to_numpy().astype(np.uint64)[owners(offsets)] << 32
                | keys
            )
            return lambda hashes: lookup_sorted(
                repeated_keys, totals, to_bucketed_keys(hashes), 1
            )

        return self._round_trip(
            _COUNT,
            bucket_count,
            build_chunk_requests,
            lambda rows, responses: process_fn(rows, build_lookup(responses)),
            schema,
        )

    def with_minima(
        self,
        entries_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
        process_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compute the global minimum value per key, then apply ``process_fn(rows, minima)`` to each chunk.

        ``entries_fn`` returns a chunk's ``(routing_hashes, keys, values)``, and ``minima`` has one value per entry. The
        routing hash is a second hash of the data behind the key. It selects the bucket, so a 64-bit key can collide
        only with the million or so keys in its bucket and chunk, regardless of corpus size.
        """
        bucket_count = self._bucket_count(1.0)

        def build_chunk_requests(chunk_id: int, rows: pa.Table) -> pa.Table:
            routing_hashes, keys, values = entries_fn(rows)
            key_order = np.argsort(keys)
            run_starts = run_offsets(keys[key_order])[:-1]
            buckets = routing_hashes[key_order[run_starts]] % bucket_count
            minima = np.minimum.reduceat(values[key_order], run_starts)
            bucket_order = np.argsort(buckets)
            return build_requests(
                chunk_id,
                buckets[bucket_order],
                keys=keys[key_order[run_starts[bucket_order]]],
                values=minima[bucket_order],
            )

        def process_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            _, keys, values = entries_fn(rows)
            all_keys = np.concatenate([keys, unpacked(responses["keys"], np.uint64)[0]])
            all_values = np.concatenate(
                [values, unpacked(responses["values"], np.int64)[0]]
            )
            return process_fn(
                rows, aggregate_by_key(all_keys, all_values, np.minimum)[: len(keys)]
            )

        return self._round_trip(
            _MINIMUM, bucket_count, build_chunk_requests, process_responses, schema
        )

    def _bucket_count(self, hashes_per_word: float) -> int:
        """Return enough buckets to use all cores and give each about as many hashes as a full chunk has words."""
        spark = self._stored.rows.sparkSession
        size_based_count = math.ceil(
            (self._stored.metrics["size"] or 0)
            * hashes_per_word
            / CHUNK_BYTES.get(spark)
        )
        return max(
            1,
            size_based_count,
            min(self._stored.count, 4 * spark.sparkContext.defaultParallelism),
        )

    def _sent(
        self, message_fn: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, payload in zip(
                    batch["chunk"].to_pylist(), batch["payload"]
                ):
                    yield from message_fn(
                        chunk_id, _deserialize_chunk(chunk_id, payload)
                    ).to_batches()

        return self._stored.rows.mapInArrow(emit_messages, schema)

    def _round_trip(
        self,
        aggregator: KeyAggregator,
        bucket_count: int,
        request_fn: Callable[[int, pa.Table], pa.Table],
        process_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Send each chunk's requests and process its responses, which are the same with or without relays."""
        if bucket_count <= DIRECT_BUCKETS.get(self._stored.rows.sparkSession):
            return self.with_messages(
                aggregator.answers(self._sent(request_fn, MESSAGE_SCHEMA)),
                process_fn,
                schema,
            )
        relays = RelayCombiner(aggregator, min(math.isqrt(bucket_count) + 1, 2**16))
        responses = relays.answers(
            self._sent(
                lambda chunk_id, rows: relays.bundled(
                    chunk_id, request_fn(chunk_id, rows)
                ),
                BUNDLE_SCHEMA,
            )
        )
        return self.with_messages(
            responses,
            lambda rows, bundles: process_fn(rows, relays.unbundled(bundles)),
            schema,
        )
