"""Detect and remove documents that contain exact or near-exact copies of benchmark items."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from kithgraph.llm.edit_search import (
    ItemIndex,
    tokenize_normalized,
    size_band,
    walks_for_recall,
)
from kithgraph.llm.frames import WorkerCachedBroadcast, unique_column_name, text_udf
from kithgraph.plans.scratch import Snapshot, materialize, union_snapshots
from kithgraph.settings import Setting

# Bytes of benchmark text to index and broadcast per pass. The index needs up to 10x this much memory.
BENCHMARK_BLOCK_BYTES = Setting("spark.kithgraph.llm.benchmarkBlockBytes", 8 * 2**20)

# Fixed cost of an item's index keys, however short the item is, in equivalent bytes of text.
_ITEM_OVERHEAD_BYTES = 256
_LEAKS_TYPE = "array<struct<item_id: bigint, edit_distance: int>>"


def _calibrate_walk_counts(
    items: DataFrame, max_edit_ratio: float, recall: float
) -> dict[int, int]:
    """Calibrate the walk count for each item size band on the executors. There are four bands per doubling of size."""

    def compute_bands(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(size_band, np.diff(tokenize_normalized(texts).offsets).tolist()),
            pa.int64(),
        )

    def calibrate(bands: pa.Array) -> pa.Array:
        return pa.array(
            [
                walks_for_recall(band, max_edit_ratio, recall)
                for band in bands.to_pylist()
            ],
            pa.int64(),
        )

    bands = items.select(
        greatest(text_udf(compute_bands, "bigint")("text"), lit(1)).alias("band")
    ).distinct()
    repartitioned = bands.repartition(
        items.sparkSession.sparkContext.defaultParallelism
    )
    return dict(
        repartitioned.select("band", arrow_udf(calibrate, "bigint")("band")).collect()
    )


def _find_leaks_in_block(
    block: DataFrame, max_edit_ratio: float, walk_counts: Mapping[int, int]
) -> Column:
    items = block.distinct().toArrow()
    index_and_ids = (
        ItemIndex(items["text"], max_edit_ratio, walk_counts),
        items["item_id"].to_pylist(),
    )
    broadcast_index = WorkerCachedBroadcast(block.sparkSession, index_and_ids)

    def search(texts: pa.Array) -> pa.Array:
        index, item_ids = broadcast_index.get()
        leaks = [
            [(item_ids[item_idx], distance) for item_idx, distance in matches.items()]
            for matches in index.search(texts)
        ]
        return pa.array(
            leaks,
            pa.list_(pa.struct({"item_id": pa.int64(), "edit_distance": pa.int32()})),
        )

    return text_udf(search, _LEAKS_TYPE)(col("text").cast("string"))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.99,
    name: str = "leaks",
) -> DataFrame:
    """Add column ``name`` with the sorted ``(item_id, edit_distance)`` of the ``benchmark`` items in each document.

    Texts are compared word by word, ignoring case and punctuation. In scripts without spaces, each character is a word.
    An item matches if inserting, deleting or substituting at most ``max_edit_ratio`` of its words yields a passage of
    the document. Exact matches are always found. Matches with the maximum number of edits, scattered or contiguous, are
    found with a probability of about ``recall`` or higher, at any position. Every reported match is verified.

    The documents are scanned once per benchmark block. Usually there is a single block and no shuffle. With multiple
    blocks, each pass persists only its matches, which are then joined to the documents on a hash of the text.

    Null or empty texts and items without words never match. Each row is evaluated on its own full text, regardless of
    its ID. Duplicate items are reported once. Items are never truncated, and verifying a candidate passage takes time
    quadratic in its length.
    """
    if not (0 <= max_edit_ratio < 0.5 and 0 < recall < 1):
        raise ValueError(
            "max_edit_share must be from 0 to under 0.5, and recall between 0 and 1"
        )
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    block_count = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES.get(items.sparkSession))
    empty_leaks = array().cast(_LEAKS_TYPE)
    if not block_count:
        return documents.withColumn(name, empty_leaks)
    walk_counts = _calibrate_walk_counts(items, max_edit_ratio, recall)
    block_id = pmod(xxhash64("item_id", "text"), block_count)
    block_leaks = (
        _find_leaks_in_block(items.filter(block_id == i), max_edit_ratio, walk_counts)
        for i in range(block_count)
    )
    if block_count == 1:
        return documents.withColumn(name, sort_array(next(block_leaks)))

    text_hash = struct(*(xxhash64(lit(seed), "text") for seed in (0, 1)))
    key_col = unique_column_name(documents, f"{name}_key")
    leaks_col = unique_column_name(documents, f"{name}_found")
    snapshots = [
        Snapshot(documents.select(text_hash, explode(leaks)).toDF("content", "leak"))
        for leaks in block_leaks
    ]
    leaks_by_hash = (
        union_snapshots(snapshots)
        .distinct()
        .groupBy("content")
        .agg(sort_array(collect_list("leak")))
    )
    joined = documents.join(
        materialize(leaks_by_hash.toDF(key_col, leaks_col)),
        text_hash == col(key_col),
        "left",
    )
    return joined.withColumn(name, coalesce(leaks_col, empty_leaks)).drop(
        key_col, leaks_col
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.99,
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds a match and return the remaining rows unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        find_leaks(documents, benchmark, max_edit_ratio, recall, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
