"""Counting the two-step walks between users inside tasks, without a row per step or per walk.

Walkers are hashed to buckets of bounded work. The circle of a host, which is the host followed by its neighbours,
travels once to each bucket that holds any of its walkers, compressed together with many others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithgraph.functions.arrays import (
    compress_array,
    decompress_array,
    mix64,
    counts_to_offsets,
    owners,
    flatten_list_column,
    concat_ranges,
    row_sums,
    run_offsets,
    slice_by_weight,
)
from kithgraph.plans.tasks import task_count

_MESSAGE_COLUMNS = ["ids", "sizes", "walkers"]
_COUNT_COLUMNS = ["user_id", "candidate_id", "common_count"]
_MAX_BUFFERED_IDS = 2**20
_WALKS_PER_BATCH = 2**17


def _hash_to_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) % buckets).view(np.int64)


def _locate_walk_sources(
    offsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The place of every walker among the ids of some circles, and the circle that it is in."""
    return concat_ranges(offsets[:-1] + 1, counts), owners(counts_to_offsets(counts))


def _build_bucket_messages(circles: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    (ids, offsets), walkers = (
        flatten_list_column(circles["ids"]),
        circles["walkers"].to_numpy(),
    )
    ids, sizes, (places, circle) = (
        ids.to_numpy(),
        np.diff(offsets),
        _locate_walk_sources(offsets, walkers),
    )
    wanted = np.sort(_hash_to_bucket(ids[places], buckets) << 32 | circle)
    bucket, circle = np.divmod(wanted[run_offsets(wanted)[:-1]], 2**32)
    for start, stop in pairwise(run_offsets(bucket)):
        sent = circle[start:stop]
        parts = (
            ids[concat_ranges(offsets[sent], sizes[sent])],
            sizes[sent],
            walkers[sent],
        )
        fields = [
            pa.array([bucket[start]], pa.int32()),
            *(pa.array([compress_array(part)]) for part in parts),
        ]
        yield pa.record_batch(fields, ["bucket", *_MESSAGE_COLUMNS])


def _partition_neighbourhoods(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        if (count := count + len(batch["ids"].flatten())) >= _MAX_BUFFERED_IDS:
            yield from _build_bucket_messages(pa.Table.from_batches(held), buckets)
            held, count = [], 0
    if count:
        yield from _build_bucket_messages(pa.Table.from_batches(held), buckets)


def _top_k_indices_per_user(
    users: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    """The places of the ``k`` highest ``counts`` of each of the sorted ``users``, ties to the earlier place."""
    offsets = run_offsets(users)
    return np.argsort((users << 32) - counts, kind="stable")[
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    ]


def _count_walks_in_bucket(
    messages: pa.Table, buckets: int, at_least: int, k: int | None
) -> pa.Table:
    ids, sizes, walkers = (
        np.concatenate(
            [decompress_array(part.as_buffer(), np.int64) for part in messages[name]]
        )
        for name in _MESSAGE_COLUMNS
    )
    (names, codes), offsets = np.unique(ids, return_inverse=True), counts_to_offsets(
        sizes
    )
    places = np.flatnonzero(
        (_hash_to_bucket(names, buckets) == messages["bucket"][0].as_py())[codes]
    )
    circle = np.searchsorted(offsets, places, "right") - 1
    is_walker = (places > offsets[circle]) & (
        places <= offsets[circle] + walkers[circle]
    )
    walker, circle = np.divmod(
        np.sort((codes[places] << 32 | circle)[is_walker]), 2**32
    )
    # A host is a neighbour of its walkers. It lacks the last bit, so it sorts before any walks that end at it.
    codes = codes << 1 | 1
    codes[offsets[:-1]] -= 1

    found, steps = [], run_offsets(walker)
    for some in slice_by_weight(row_sums(sizes[circle], steps), _WALKS_PER_BATCH):
        own = slice(steps[some.start], steps[some.stop])
        lengths = sizes[circle[own]]
        walks = np.sort(
            np.repeat(walker[own] << 32, lengths)
            | codes[concat_ranges(offsets[circle[own]], lengths)]
        )
        runs = run_offsets(walks >> 1)
        firsts, counts = walks[runs[:-1]], np.diff(runs)
        kept = np.flatnonzero(
            (counts >= at_least)
            & (firsts & 1 == 1)
            & (firsts >> 32 != firsts % 2**32 >> 1)
        )
        if k is not None:
            kept = kept[_top_k_indices_per_user(firsts[kept] >> 32, counts[kept], k)]
        user, candidate = np.divmod(firsts[kept], 2**32)
        found.append(
            pa.record_batch(
                [names[user], names[candidate >> 1], counts[kept]], _COUNT_COLUMNS
            )
        )
    return pa.Table.from_batches(found)


def count_two_hop_walks(
    circles: DataFrame, walk_count: int, at_least: int, k: int | None = None
) -> DataFrame:
    """``(user_id, candidate_id, common_count)`` for each walker and those in ``at_least`` so many of its circles.

    A row of ``circles`` has as ``ids`` a host and then its neighbours, of whom the first so many are ``walkers``. The
    hosts of a walker are no candidates for it. With ``k``, only its best ``k`` are given, ties to the smaller id.
    ``walk_count``, about the number of all walks, sizes the tasks; those of one walker must fit one.
    """
    buckets = task_count(circles.sparkSession, walk_count)
    typed = circles.selectExpr("CAST(ids AS array<bigint>)", "bigint(walkers)")
    schema = "bucket int, ids binary, sizes binary, walkers binary"
    dealt = typed.mapInArrow(
        lambda batches: _partition_neighbourhoods(batches, buckets), schema
    ).repartitionById(buckets, "bucket")
    return dealt.groupBy("bucket").applyInArrow(
        lambda messages: _count_walks_in_bucket(messages, buckets, at_least, k),
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
