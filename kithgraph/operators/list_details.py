"""Enrich lists of ids with names and states, without exploding the lists.

Pairs and their lists are packed into compressed pages. Each page looks up each distinct id once, so no id becomes a hot
key, and the results are copied into the lists inside the task. Text is shuffled once per page instead of once per item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import groupby, pairwise
from operator import itemgetter
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from kithgraph.functions.arrays import (
    columns,
    compress_array,
    decompress_array,
    decompress_rows,
    coalesce_batches,
    counts_to_offsets,
    flatten_list_column,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from kithgraph.functions.ids import ID_LIST_TYPE
from kithgraph.functions.rows import union_all
from kithgraph.operators.adjacency import PAIR_KEYS
from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.tasks import task_count
from kithgraph.settings import TASK_EDGES

_PIECE_SCHEMA = "page bigint, array string, piece bigint, length bigint, data binary"
_DETAILS_SCHEMA = "user_a bigint, user_b bigint, details array<struct<friend_id: bigint, name: string, state: string>>"
_RECORD_SCHEMA = pa.schema(
    {"friend_id": pa.int64(), "name": pa.string(), "state": pa.string()}
)
_RECORD_COLUMNS = _RECORD_SCHEMA.names
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": ["name", "state"],
    "column_encoding": {"friend_id": "DELTA_BINARY_PACKED"},
    "write_statistics": False,
    "store_schema": False,
}
# These page arrays are mostly ascending, so they benefit from delta encoding.
_DELTA_ENCODED_ARRAYS = ("user_a", "ids")
_VALUES_PER_BATCH = 2**17
_LOOKUP_RESULTS_PER_BATCH = 2**20
# Memory cost, measured in edges, of a lookup key in a Spark sort and of a page item with its lookup result.
_LOOKUP_WEIGHT = 2
_ITEM_WEIGHT = 5


class _PageSnapshot(Snapshot):
    """A snapshot of page pieces. The rows are large, so they are written and read in small row groups."""

    write_options = MappingProxyType(
        {"parquet.block.size": str(2**23), "parquet.page.size.row.check.min": "4"}
    )


def _pack_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack lists into dictionary-encoded pages, each storing its distinct ``ids`` and every item's index into them."""
    pages = coalesce_batches(
        batches, page_size, lambda batch: len(batch) + len(batch["ids"].flatten())
    )
    for page_idx, page in enumerate(pages):
        items, offsets = flatten_list_column(page["ids"])
        ids, ranks = np.unique(items.to_numpy(), return_inverse=True)
        arrays = dict(
            zip(PAIR_KEYS, columns(page, *PAIR_KEYS)),
            sizes=np.diff(offsets),
            ids=ids,
            ranks=ranks,
        )
        for name, values in arrays.items():
            for piece_idx, piece in enumerate(
                np.array_split(values, 1 + len(values) // _VALUES_PER_BATCH)
            ):
                row = {
                    "page": page["task"][0].as_py() << 32 | page_idx,
                    "array": name,
                    "piece": piece_idx,
                }
                data = compress_array(
                    np.diff(piece, prepend=0)
                    if name in _DELTA_ENCODED_ARRAYS
                    else piece
                )
                yield pa.RecordBatch.from_pylist(
                    [{**row, "length": len(piece), "data": data}]
                )


def _emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page_id, data in zip(batch["page"].to_pylist(), batch["data"]):
            ids = np.cumsum(decompress_array(data.as_buffer(), "i8"))
            yield pa.record_batch(
                {"page": np.full(len(ids), page_id), "friend_id": ids}
            )


def _pack_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each page's lookup results as an extra piece, using Parquet to dictionary-encode names and states."""
    for results in coalesce_batches(batches, _LOOKUP_RESULTS_PER_BATCH):
        results = results.take(np.lexsort(columns(results, "friend_id", "page")))
        (page_ids,), records = columns(results, "page"), results.select(_RECORD_COLUMNS)
        for start, stop in pairwise(run_offsets(page_ids)):
            pq.write_table(records[start:stop], buffer := BytesIO(), **_PARQUET_OPTIONS)
            yield pa.record_batch(
                {
                    "page": [page_ids[start]],
                    "array": ["answers"],
                    "data": [buffer.getvalue()],
                }
            )


def _enrich_page(pieces: pa.Table) -> Iterator[pa.RecordBatch]:
    """Decode one page from its pieces and yield its pairs with details from the lookup results."""

    def get_piece_data(name: str) -> pa.ChunkedArray:
        return pieces.filter(pc.equal(pieces["array"], name)).sort_by("piece")["data"]

    def decode_array(name: str) -> np.ndarray:
        parts = decompress_rows(get_piece_data(name), "i8")
        return np.concatenate(
            [
                np.cumsum(part) if name in _DELTA_ENCODED_ARRAYS else part
                for part in parts
            ]
        )

    user_a, user_b, sizes, ids, ranks = map(
        decode_array, [*PAIR_KEYS, "sizes", "ids", "ranks"]
    )
    tables = [
        pq.ParquetFile(blob.as_buffer()).read(use_threads=False).cast(_RECORD_SCHEMA)
        for blob in get_piece_data("answers")
    ]
    results = pa.concat_tables([_RECORD_SCHEMA.empty_table(), *tables])
    results = results.take(np.argsort(results["friend_id"].to_numpy()))
    records = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in results.columns], _RECORD_COLUMNS
    )
    match_starts, match_ends = (
        np.searchsorted(results["friend_id"].to_numpy(), ids, side)
        for side in ("left", "right")
    )
    offsets = counts_to_offsets(sizes)
    match_counts = match_ends - match_starts
    for chunk in slice_by_weight(sizes + 1, _VALUES_PER_BATCH):
        bounds = offsets[chunk.start : chunk.stop + 1]
        item_ranks = ranks[bounds[0] : bounds[-1]]
        matched = records.take(
            concat_ranges(match_starts[item_ranks], match_counts[item_ranks])
        )
        details = pa.ListArray.from_arrays(
            counts_to_offsets(match_counts[item_ranks])[bounds - bounds[0]], matched
        )
        yield pa.record_batch(
            [user_a[chunk], user_b[chunk], details], [*PAIR_KEYS, "details"]
        )


def _enrich_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page_slices = (
        (batch["page"][start].as_py(), batch[start:stop])
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["page"].to_numpy()))
    )
    for _, group in groupby(page_slices, itemgetter(0)):
        yield from _enrich_page(pa.Table.from_batches([rows for _, rows in group]))


def enrich_lists(pairs: DataFrame, ids_col: str, profiles: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, details)`` with a ``(friend_id, name, state)`` for each id in ``ids_col`` with a profile.

    Item order and duplicates are preserved, and no pair is dropped.
    """
    spark = pairs.sparkSession
    key_cols = [col(key).cast("bigint") for key in PAIR_KEYS]
    lists = pairs.select(
        *key_cols,
        col(ids_col).cast(ID_LIST_TYPE).alias("ids"),
        spark_partition_id().alias("task"),
    )
    is_ids_piece = col("array") == "ids"
    pages = _PageSnapshot(
        lists.mapInArrow(
            partial(_pack_pages, TASK_EDGES.get(spark) // _ITEM_WEIGHT + 1),
            _PIECE_SCHEMA,
        ),
        asked=F.sum(when(is_ids_piece, col("length"))),
        values=F.sum("length"),
    )
    lookup_count, value_count = (
        pages.metrics[name] or 0 for name in ("asked", "values")
    )
    lookup_keys = pages.rows.filter(is_ids_piece).mapInArrow(
        _emit_lookup_keys, "page bigint, friend_id bigint"
    )
    friend_profiles = profiles.select(
        col("user_id").cast("bigint").alias("friend_id"), "name", "state"
    )
    num_partitions = max(
        task_count(spark, _LOOKUP_WEIGHT * lookup_count),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    lookup_results = lookup_keys.repartition(num_partitions, "friend_id").join(
        friend_profiles, "friend_id"
    )
    packed_results = lookup_results.mapInArrow(
        _pack_lookup_results, "page bigint, array string, data binary"
    )
    all_pieces = union_all([pages.rows.drop("length"), packed_results])
    by_page = all_pieces.repartition(
        task_count(spark, lookup_count + value_count), "page"
    ).sortWithinPartitions("page")
    return by_page.mapInArrow(_enrich_pages, _DETAILS_SCHEMA)
