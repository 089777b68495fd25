"""Sequence packing: fill training windows using strategies fitted by least squares to the length histogram.

Each task numbers its own pieces within each length. Adding the counts of the preceding tasks gives a piece's global
rank without a sort, however skewed the lengths are. The packing plan is a few thousand ranges of these ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    spark_partition_id,
    substring,
)

from kithgraph.functions.arrays import (
    counts_to_offsets,
    owners,
    pack_binary_rows,
    concat_ranges,
    unpacked,
)
from kithgraph.llm.fillings import PackingStrategy, plan_packing_strategies
from kithgraph.llm.frames import WorkerCachedBroadcast, text_udf
from kithgraph.llm.texts import iter_batch_slices
from kithgraph.llm.token_files import compute_checksums
from kithgraph.llm.tokenizing import Encoder
from kithgraph.plans.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"
_RESULT_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
]


class Slots(NamedTuple):
    """Slots for ``count`` pieces of one length, starting at ``first_rank``. Positions are global token offsets."""

    length: int
    first_rank: int
    count: int
    first_position: int
    stride: int


def allocate_slots(
    strategies: list[PackingStrategy], capacity: int, max_padding: int
) -> tuple[list[Slots], list[Slots]]:
    """Return the slots for strategies within ``max_padding``, and contiguous slots after them for all other pieces."""
    packed_slots = []
    leftover_slots = []
    packed_counts = Counter()
    leftover_counts = Counter()
    position = 0
    for lengths, repeats in strategies:
        if capacity - sum(lengths) > max_padding:
            for length in lengths:
                leftover_counts[length] += repeats
            continue
        for length, offset in zip(lengths, counts_to_offsets(lengths).tolist()):
            packed_slots.append(
                Slots(
                    length, packed_counts[length], repeats, position + offset, capacity
                )
            )
            packed_counts[length] += repeats
        position += repeats * capacity
    for length, count in leftover_counts.items():
        leftover_slots.append(
            Slots(length, packed_counts[length], count, position, length)
        )
        position += count * length
    return packed_slots, leftover_slots


def _split_into_numbered_pieces(
    source: Iterator[pa.RecordBatch],
    encoder: WorkerCachedBroadcast[Encoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split each document into full windows and a remainder.

    ``number`` is a piece's index among the task's pieces of the same length.
    """
    running_counts = np.zeros(capacity + 1, np.int64)
    for rows in (
        batch[part] for batch in source for part in iter_batch_slices(batch["text"])
    ):
        ids, offsets = encoder.get().encode(rows["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = owners(counts_to_offsets(piece_counts))
        starts = concat_ranges(0, piece_counts) * capacity
        piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        lengths = np.diff(piece_offsets)
        local_ranks = np.empty_like(starts)
        counts = np.bincount(lengths, minlength=len(running_counts))
        local_ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        pieces = {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids_crc32": compute_checksums(ids, piece_offsets),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "ids": pack_binary_rows(ids, piece_offsets),
            "number": local_ranks,
        }
        yield pa.record_batch(pieces)


def _assign_slots(
    pieces: DataFrame, counts: DataFrame, slots: list[Slots], capacity: int
) -> DataFrame:
    """Return the pieces whose ranks fall in ``slots``, with the ``sequence_id`` and ``offset`` where they start."""
    spark = pieces.sparkSession
    fields = list(Slots._fields)
    # Each strategy exhausts a length or is part of the sparse solution, so capacity alone bounds the number of slots.
    plan = spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(fields)).T.copy()), fields
        )
    )
    # Avoid a broadcast join: the counts grow with the corpus, but compress so well that Spark underestimates them.
    rank_offsets = counts.drop("count").hint("shuffle_hash")
    joined = pieces.join(rank_offsets, ["task", "length"]).join(
        broadcast(plan), "length"
    )
    assigned = joined.withColumn("slot", expr("before + number - first_rank")).filter(
        "slot >= 0 AND slot < count"
    )
    position = "(first_position + slot * stride)"
    return assigned.selectExpr(
        "*",
        f"{position} DIV {capacity} AS sequence_id",
        f"{position} % {capacity} AS offset",
    )


def _split_at_window_boundaries(
    pieces: DataFrame, dtype: np.dtype, capacity: int
) -> DataFrame:
    """Split pieces that overflow their sequence, moving the overflow to the start of the next sequence."""
    head_length = least("length", capacity - col("offset"))
    halves = pieces.select(
        "*", head_length.alias("head"), explode(array(lit(0), lit(1))).alias("half")
    )
    skipped = col("half") * col("head")
    length = expr("IF(half = 0, head, length - head)")
    split_columns = {
        "start": col("start") + skipped,
        "length": length,
        "sequence_id": col("sequence_id") + col("half"),
        "offset": expr("IF(half = 0, offset, 0)"),
        "ids": substring(
            "ids",
            (skipped * dtype.itemsize + 1).cast("int"),
            (length * dtype.itemsize).cast("int"),
        ),
    }
    checksum = text_udf(lambda ids: compute_checksums(*unpacked(ids, dtype)), "bigint")
    return (
        halves.withColumns(split_columns)
        .filter("length > 0")
        .withColumn("ids_crc32", checksum("ids"))
    )


def fill_windows(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 2048,
    depth: int = 3,
    max_padding: int = 16,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``capacity`` tokens with very little padding.

    Longer documents are split into full-length pieces and a remainder. A least-squares solver combines up to ``depth``
    whole pieces into full sequences, and the leftovers are packed greedily. Where that would need more than
    ``max_padding`` padding tokens, the pieces are concatenated instead and split again at sequence boundaries, so only
    the last sequence can exceed the limit. Setting ``max_padding`` to ``capacity`` disables these extra splits.

    Returns one row per piece, ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids)``. ``start``
    is the piece's position among its document's ``doc_tokens``, ``offset`` is its position in the sequence, and ``ids``
    holds its tokens as bytes of ``encoder.dtype``. Sequence ids are consecutive from 0.

    A null text is treated as empty and yields only the end id. Rows with a duplicate or null id are packed like any
    other. Pieces of the same length are assigned slots in read order. Other columns are ignored, and an empty table
    yields no pieces.
    """
    if capacity < 1 or depth < 1 or max_padding < 0:
        raise ValueError(
            "capacity and depth must be at least 1, and max_padding at least 0"
        )
    encoder.require_id(end_id)
    rows = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    split_documents = partial(
        _split_into_numbered_pieces,
        encoder=WorkerCachedBroadcast(rows.sparkSession, encoder),
        end_id=end_id,
        capacity=capacity,
    )
    numbered = rows.mapInArrow(split_documents, f"{_PIECE_SCHEMA}, number bigint")
    pieces = materialize(numbered.withColumn("task", spark_partition_id()))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    counts = materialize(
        pieces.groupBy("length", "task").count().withColumn("before", rank_offset)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    solver_strategies, greedy_strategies = plan_packing_strategies(histogram, depth)
    packed_slots, leftover_slots = allocate_slots(
        solver_strategies + greedy_strategies, capacity, max_padding
    )

    # Filter first so that pieces of other lengths do not go through the joins twice.
    candidates = pieces.filter(
        col("length").isin([slots.length for slots in leftover_slots])
    )
    leftovers = _split_at_window_boundaries(
        _assign_slots(candidates, counts, leftover_slots, capacity),
        encoder.dtype,
        capacity,
    )
    return (
        _assign_slots(pieces, counts, packed_slots, capacity)
        .select(_RESULT_COLUMNS)
        .union(leftovers.select(_RESULT_COLUMNS))
    )
