"""Request and response messages for per-key aggregation between chunks and hash buckets.

A message batches all entries from one chunk to one bucket. Chunk and bucket counts both grow with the corpus, so at
very large scale a message would shrink to a single key, and a hot key's bucket would get a message from every chunk.
Relays prevent both by limiting fan-in and fan-out to roughly the square root of the number of buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithgraph.functions.arrays import (
    mix64,
    owners,
    pack_binary_rows,
    run_offsets,
    unpacked,
)

MESSAGE_SCHEMA = "chunk bigint, bucket bigint, keys binary, values binary"
# In a bundle, ``bucket`` is the relay id and ``places`` holds each key's bucket offset within that relay's range.
BUNDLE_SCHEMA = f"{MESSAGE_SCHEMA}, places binary"


def build_requests(chunk: int, buckets: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Build one message per bucket with its slice of ``keys`` and ``values``. ``buckets`` must be sorted."""
    offsets = run_offsets(buckets)
    routing_columns = {
        "chunk": np.full(len(offsets) - 1, chunk),
        "bucket": buckets[offsets[:-1]].astype(np.int64),
    }
    return pa.table(
        routing_columns
        | {name: pack_binary_rows(array, offsets) for name, array in arrays.items()}
    )


def _build_responses(
    requests: pa.Table, offsets: np.ndarray, selected: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Build a response from each request's ``selected`` entries, addressed to its sender. Drop empty responses."""
    selected = np.flatnonzero(selected)
    offsets = np.searchsorted(selected, offsets)
    payload = {
        name: pack_binary_rows(array[selected], offsets)
        for name, array in arrays.items()
    }
    return pa.table(
        {"chunk": requests["chunk"], "bucket": requests["bucket"], **payload}
    ).filter(np.diff(offsets) > 0)


def aggregate_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Reduce ``values`` by key and return each entry's group aggregate, in input order."""
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    aggregates = np.empty(len(keys), np.int64)
    aggregates[order] = np.repeat(
        reducer.reduceat(values[order], group_offsets[:-1], dtype=np.int64),
        np.diff(group_offsets),
    )
    return aggregates


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by key. A requester receives a result only if ``is_news(result, request_value)`` is true."""

    key_type: type
    asked_type: type
    told_type: type
    fold: np.ufunc
    is_news: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def as_told(self, aggregates: np.ndarray) -> np.ndarray:
        return np.minimum(aggregates, np.iinfo(self.told_type).max).astype(
            self.told_type
        )

    def answers(self, messages: DataFrame) -> DataFrame:
        """Return the buckets' responses to requests in ``MESSAGE_SCHEMA``."""

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            keys, offsets = unpacked(requests["keys"], self.key_type)
            values, _ = unpacked(requests["values"], self.asked_type)
            results = self.as_told(aggregate_by_key(keys, values, self.fold))
            return _build_responses(
                requests,
                offsets,
                self.is_news(results, values),
                keys=keys,
                values=results,
            )

        return messages.groupBy("bucket").applyInArrow(aggregate_bucket, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class RelayCombiner:
    """Two-stage aggregation. Each range of ``span`` buckets has ``span`` relays, with chunks hashed across them.

    A relay pre-aggregates its chunks' requests, queries the buckets as a chunk would, and routes the responses back.
    """

    statistic: KeyAggregator
    span: int

    def bundled(self, chunk: int, requests: pa.Table) -> pa.Table:
        """Combine a chunk's requests into one bundle per bucket range."""
        buckets, keys, values = self._entries(requests, self.statistic.asked_type)
        bucket_offsets = buckets % self.span
        relay_offset = int(mix64(np.array([chunk], np.uint64))[0]) % self.span
        return build_requests(
            chunk,
            buckets - bucket_offsets + relay_offset,
            keys=keys,
            values=values,
            places=bucket_offsets.astype(np.uint16),
        )

    def answers(self, bundles: DataFrame) -> DataFrame:
        """Return the relays' responses to requests in ``BUNDLE_SCHEMA``."""
        by_relay = bundles.groupBy("bucket")
        forwarded = by_relay.applyInArrow(
            lambda requests: self._forward(requests), MESSAGE_SCHEMA
        )
        bucket_responses = (
            replace(self.statistic, asked_type=self.statistic.told_type)
            .answers(forwarded)
            .groupBy("chunk")
        )
        return by_relay.cogroup(bucket_responses).applyInArrow(
            lambda requests, responses: self._pass_back(requests, responses),
            BUNDLE_SCHEMA,
        )

    def unbundled(self, bundles: pa.Table) -> pa.Table:
        """Convert one chunk's relay responses back into per-bucket responses."""
        buckets, keys, values = self._entries(
            bundles.sort_by("bucket"), self.statistic.told_type
        )
        return build_requests(0, buckets, keys=keys, values=values).drop_columns(
            "chunk"
        )

    def _entries(
        self, messages: pa.Table, value_type: type
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack messages or bundles into flat bucket, key and value arrays."""
        keys, offsets = unpacked(messages["keys"], self.statistic.key_type)
        buckets = messages["bucket"].to_numpy()[owners(offsets)]
        if "places" in messages.column_names:
            buckets = (
                buckets // self.span * self.span
                + unpacked(messages["places"], np.uint16)[0]
            )
        return buckets, keys, unpacked(messages["values"], value_type)[0]

    def _runs(
        self, buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group entries by bucket and key, returning the sort order, group offsets and per-group aggregates.

        Bucket and key are packed into one sort key. A 64-bit key overlaps the bucket bits, but a relay holds no more
        keys than a bucket does, so the collision probability is no higher.
        """
        composite_keys = (buckets.view(np.uint64) << 32) + keys.astype(np.uint64)
        order = np.argsort(composite_keys)
        group_offsets = run_offsets(composite_keys[order])
        return (
            order,
            group_offsets,
            self.statistic.as_told(
                self.statistic.fold.reduceat(
                    values[order], group_offsets[:-1], dtype="i8"
                )
            ),
        )

    def _forward(self, requests: pa.Table) -> pa.Table:
        buckets, keys, values = self._entries(requests, self.statistic.asked_type)
        order, group_offsets, aggregates = self._runs(buckets, keys, values)
        first_indices = order[group_offsets[:-1]]
        bucket_order = np.argsort(
            (buckets[first_indices] % self.span).astype(np.uint16), kind="stable"
        )
        first_indices = first_indices[bucket_order]
        aggregates = aggregates[bucket_order]
        return build_requests(
            requests["bucket"][0].as_py(),
            buckets[first_indices],
            keys=keys[first_indices],
            values=aggregates,
        )

    def _pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Respond with the bucket's result (each key's last entry), falling back to the relay's own aggregate."""
        request_entries = self._entries(requests, self.statistic.asked_type)
        response_entries = self._entries(responses, self.statistic.told_type)
        buckets, keys, values = map(
            np.concatenate, zip(request_entries, response_entries)
        )
        order, group_offsets, aggregates = self._runs(buckets, keys, values)
        bucket_offsets, offsets = unpacked(requests["places"], np.uint16)
        last_indices, results = np.maximum.reduceat(
            order, group_offsets[:-1]
        ), np.empty(len(keys), aggregates.dtype)
        results[order] = np.repeat(
            np.where(
                last_indices < len(bucket_offsets), aggregates, values[last_indices]
            ),
            np.diff(group_offsets),
        )
        keys, values, results = (
            array[: len(bucket_offsets)] for array in (keys, values, results)
        )
        needs_response = self.statistic.is_news(results, values)
        return _build_responses(
            requests,
            offsets,
            needs_response,
            keys=keys,
            values=results,
            places=bucket_offsets,
        )
