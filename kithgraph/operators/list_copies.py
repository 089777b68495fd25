"""Find duplicate ids across copies of uncleaned lists, for pairs in which neither user is popular (high-degree).

Users are hashed into buckets, and each pair is assigned to the bucket of one of its users. A list is shuffled once to
every bucket that holds any of its pairs, compressed in a batch with many others. It is then copied to those pairs inside
the task, one cell (sub-partition of the bucket) at a time. No per-entry or per-pair rows are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    greatest,
    lit,
    sort_array,
    when,
)

from kithgraph.functions.arrays import (
    columns,
    compress_array,
    decompress_rows,
    coalesce_batches,
    mix64,
    counts_to_offsets,
    owners,
    flatten_list_column,
    concat_ranges,
    row_sums,
    run_offsets,
    slice_by_weight,
)
from kithgraph.functions.ids import ID_LIST_TYPE
from kithgraph.operators.adjacency import PAIR_KEYS
from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.tasks import task_count
from kithgraph.settings import POPULAR_DEGREE

_PARTITIONED_SCHEMA = "home bigint, owners binary, sizes binary, gaps binary"
_PACKED_COLUMNS = ("owners", "sizes", "gaps")
# About this many compressed cells use as much memory as one cell being processed.
_CELLS_PER_BUCKET = 12
_IDS_PER_PARTITION_BATCH = 2**20
# A sort key packs the pair's index within the batch into the high bits and the encoded id into the low bits.
_COPIES_PER_BATCH = 2**17
_CODE_BITS = 45
# Expected number of sampled entries for a user at the popularity threshold.
_MIN_SAMPLED_ENTRIES_PER_USER = 30


class _ListBatch(NamedTuple):
    """An in-memory batch of lists: the owner and size of each list, plus their flattened ids."""

    users: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    @classmethod
    def unpacked(cls, packed: pa.Table | pa.RecordBatch) -> _ListBatch:
        users, sizes, deltas = (
            np.concatenate(decompress_rows(packed[name], "i8"))
            for name in _PACKED_COLUMNS
        )
        prefix_sums = counts_to_offsets(deltas)
        return cls(
            users,
            sizes,
            prefix_sums[1:]
            - np.repeat(prefix_sums[counts_to_offsets(sizes)[:-1]], sizes),
        )

    def cells(self, bucket_count: int, cell_count: int) -> np.ndarray:
        """Assign each entry to its owner's or its friend's cell, whichever has the bucket ahead on an odd-sized hash ring."""
        owner_cell, friend_cell = (
            (mix64(ids.view(np.uint64)) % cell_count).astype(np.int32)
            for ids in (self.users, self.ids)
        )
        owner_cell = np.repeat(owner_cell, self.sizes)
        distance = (friend_cell - owner_cell) % bucket_count
        return np.where(
            np.where(
                distance == 0, friend_cell > owner_cell, distance <= bucket_count // 2
            ),
            friend_cell,
            owner_cell,
        )

    def dealt(
        self, partition_ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per partition with the compressed lists of the entries selected by ``mask``. Ids are delta-encoded."""
        offsets = counts_to_offsets(self.sizes)
        deltas = np.diff(self.ids, prepend=0)
        list_starts = offsets[:-1][self.sizes > 0]
        deltas[list_starts] = self.ids[list_starts]
        routing_keys = np.sort(
            partition_ids[mask].astype(np.int64) << 32 | owners(offsets)[mask]
        )
        routing_keys = routing_keys[run_offsets(routing_keys)[:-1]]
        for start, stop in pairwise(run_offsets(routing_keys >> 32)):
            list_idx = routing_keys[start:stop].astype(np.uint32)
            arrays = (
                self.users[list_idx],
                self.sizes[list_idx],
                deltas[concat_ranges(offsets[list_idx], self.sizes[list_idx])],
            )
            fields = {
                name: [compress_array(values)]
                for name, values in zip(_PACKED_COLUMNS, arrays)
            }
            yield pa.record_batch({"home": [routing_keys[start] >> 32], **fields})


def _partition_lists(
    popular: np.ndarray, bucket_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(
        batches,
        _IDS_PER_PARTITION_BATCH,
        lambda batch: len(batch) + len(batch["friends"].flatten()),
    ):
        (users,), (ids, offsets) = columns(rows, "user_id"), flatten_list_column(
            rows["friends"]
        )
        lists = _ListBatch(users, np.diff(offsets), ids.to_numpy())
        is_regular_pair = ~(
            np.isin(lists.ids, popular)
            | np.repeat(np.isin(users, popular), lists.sizes)
        )
        yield from lists.dealt(lists.cells(bucket_count, bucket_count), is_regular_pair)


def _process_bucket(
    popular: np.ndarray,
    bucket_count: int,
    cell_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition one bucket's lists into compressed cells, then decompress and process one cell at a time."""
    by_cell = defaultdict(list)
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        bucket = row["home"][0].as_py()
        lists = _ListBatch.unpacked(row)
        cells = lists.cells(bucket_count, cell_count)
        for packed in lists.dealt(
            cells, (cells % bucket_count == bucket) & ~np.isin(lists.ids, popular)
        ):
            by_cell[packed["home"][0].as_py()].append(packed)
    for cell in sorted(by_cell):
        lists = _ListBatch.unpacked(pa.Table.from_batches(by_cell.pop(cell)))
        entry_idx = np.flatnonzero(lists.cells(bucket_count, cell_count) == cell)
        yield from _find_duplicate_ids(
            lists, entry_idx[~np.isin(lists.ids[entry_idx], popular)]
        )


def _find_duplicate_ids(
    lists: _ListBatch, entry_idx: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs for the given entries, each with all but the first occurrence of every id in its list copies."""
    (users, sizes, ids), offsets = lists, counts_to_offsets(lists.sizes)
    list_idx = np.searchsorted(offsets, entry_idx, "right") - 1
    user_a = np.minimum(users[list_idx], ids[entry_idx])
    user_b = np.maximum(users[list_idx], ids[entry_idx])
    order = np.lexsort((user_b, user_a))
    list_idx = list_idx[order]
    user_a = user_a[order]
    user_b = user_b[order]
    pair_offsets = np.flatnonzero(
        np.concatenate([[True], np.diff(user_a) | np.diff(user_b), [True]])
    )

    min_id = ids.min()
    range_fits = int(ids.max()) - int(min_id) < 2**_CODE_BITS
    unique_ids, codes = (
        (None, ids - min_id) if range_fits else np.unique(ids, return_inverse=True)
    )
    weights = row_sums(sizes[list_idx], pair_offsets)
    for chunk in slice_by_weight(weights, _COPIES_PER_BATCH):
        chunk_lists = list_idx[pair_offsets[chunk.start] : pair_offsets[chunk.stop]]
        prefixes = np.arange(chunk.stop - chunk.start + 1) << _CODE_BITS
        keys = np.sort(
            np.repeat(prefixes[:-1], weights[chunk])
            | codes[concat_ranges(offsets[chunk_lists], sizes[chunk_lists])]
        )
        keys = keys[1:][keys[1:] == keys[:-1]]
        dup_codes = keys & 2**_CODE_BITS - 1
        dup_ids = pa.ListArray.from_arrays(
            np.searchsorted(keys, prefixes),
            dup_codes + min_id if range_fits else unique_ids[dup_codes],
        )
        yield pa.record_batch(
            [user_a[pair_offsets[chunk]], user_b[pair_offsets[chunk]], dup_ids],
            [*PAIR_KEYS, "mutual_friends"],
        )


class RawFriendLists:
    """Uncleaned friend lists from adjacency rows, materialized once.

    ``popular`` holds the ``user_id`` of users whose out-degree or estimated in-degree is too high for bucketing. It only
    determines which code path computes a pair, not the result.
    """

    def __init__(self, adjacency: DataFrame):
        spark = adjacency.sparkSession
        threshold = POPULAR_DEGREE.get(adjacency.sparkSession)
        friends = sort_array(array_compact("friends")).cast(ID_LIST_TYPE)
        size = F.size("friends").cast("bigint")
        lists = adjacency.dropna(subset="user_id").select(
            col("user_id").cast("bigint"), friends.alias("friends")
        )
        # A list is shuffled to its owner's bucket and, at most, to the buckets of about half its entries.
        snapshot = Snapshot(
            lists, travelling=F.sum(when(size <= threshold, size * (1 + size / 2)))
        )
        self.rows = snapshot.rows
        shuffle_size = snapshot.metrics["travelling"] or 0
        self._bucket_count = task_count(spark, shuffle_size / _CELLS_PER_BUCKET) - 1 | 1
        self._cell_count = self._bucket_count * round(
            task_count(spark, shuffle_size) / self._bucket_count
        )

        fraction = min(1.0, _MIN_SAMPLED_ENTRIES_PER_USER / threshold)
        incoming = self.rows.select(explode("friends"), lit(1 / fraction)).sample(
            fraction, seed=0
        )
        outgoing = self.rows.select(
            "user_id", size.alias("owned"), lit(0).alias("named")
        )
        weights = outgoing.union(
            incoming.toDF("user_id", "named").select("user_id", lit(0), "named")
        )
        degrees = weights.groupBy("user_id").agg(
            greatest(F.sum("owned"), F.sum("named")).alias("entries")
        )
        self.popular = Snapshot(
            degrees.filter(col("entries") > threshold).select("user_id")
        )

    def touching(self, popular: np.ndarray) -> DataFrame:
        """Return the rows whose owner is in ``popular`` or whose list contains a ``popular`` id."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (users,), (ids, offsets) = columns(
                    batch, "user_id"
                ), flatten_list_column(batch["friends"])
                yield batch.filter(
                    np.isin(users, popular)
                    | (row_sums(np.isin(ids.to_numpy(), popular), offsets) > 0)
                )

        return self.rows.mapInArrow(filter_batches, self.rows.schema)

    def repeats_without(self, popular: np.ndarray) -> DataFrame:
        """Return legacy-mode ``(user_a, user_b, mutual_friends)`` for the pairs with no ``popular`` user."""
        packed = self.rows.mapInArrow(
            partial(_partition_lists, popular, self._bucket_count), _PARTITIONED_SCHEMA
        )
        bucketed = packed.repartitionById(self._bucket_count, col("home").cast("int"))
        process_bucket = partial(
            _process_bucket, popular, self._bucket_count, self._cell_count
        )
        return bucketed.mapInArrow(
            process_bucket,
            f"user_a bigint, user_b bigint, mutual_friends {ID_LIST_TYPE}",
        )
