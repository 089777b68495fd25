"""Pack documents into training sequences with best-fit decreasing, planned on a histogram of their lengths.

Best-fit decreasing treats pieces of equal length as interchangeable, and likewise sequences with equal remaining
capacity. It can therefore run on counts, in time and space that depend only on the sequence length. The plan is a few
thousand runs of slots, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from kithgraph.functions.arrays import (
    counts_to_offsets,
    owners,
    pack_binary_rows,
    concat_ranges,
)
from kithgraph.llm.frames import WorkerCachedBroadcast
from kithgraph.llm.texts import iter_batch_slices
from kithgraph.llm.token_files import compute_checksums
from kithgraph.llm.tokenizing import Encoder
from kithgraph.plans.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


class SlotRun(NamedTuple):
    """``slots`` equal-length pieces from ``first_rank`` on, placed ``per_sequence`` each in consecutive sequences."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces of each length."""
    runs, sequence_count = [], 0
    # Sorted (free space, first sequence, sequence count) for each group of consecutive, identically filled sequences.
    groups: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = sequence_count
                group_size = max(1, remaining // (capacity // length))
                sequence_count += group_size
            # A sequence that receives a piece remains the best fit for the next one, until no more fit.
            per_sequence = min(free_space // length, remaining)
            filled_count = min(group_size, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    filled_count * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += filled_count * per_sequence
            insort(
                groups,
                (free_space - per_sequence * length, first_sequence, filled_count),
            )
            if filled_count < group_size:
                insort(
                    groups,
                    (
                        free_space,
                        first_sequence + filled_count,
                        group_size - filled_count,
                    ),
                )
    return runs


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_idx = owners(counts_to_offsets(piece_counts))
    piece_idx = concat_ranges(0, piece_counts)
    piece_offsets = np.append(
        0, offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    pieces = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_offsets[:-1] - offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "ids_crc32": compute_checksums(token_ids, piece_offsets),
        "ids": pack_binary_rows(token_ids, piece_offsets),
    }
    return pa.record_batch(pieces)


def _tokenize_into_pieces(
    documents: DataFrame, encoder: Encoder, end_id: int, capacity: int
) -> DataFrame:
    broadcast_encoder = WorkerCachedBroadcast(documents.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice],
                    *broadcast_encoder.get().encode(batch["text"][batch_slice], end_id),
                    capacity,
                )

    texts_df = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _rank_pieces_by_length(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the pieces with their ``rank`` among those of the same length, and the histogram of lengths.

    Full-length pieces can make up most of the rows. To avoid skew, pieces are ranked within salted buckets, and each
    rank is then offset by the cumulative count of the preceding buckets.
    """
    salt_count = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_cols = ["doc_id", "piece", "start", "ids_crc32"]
    bucket_cols = ["length", "salt"]
    salted_df = pieces.withColumn("salt", pmod(xxhash64(*key_cols), salt_count))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    buckets_df = materialize(
        salted_df.groupBy(bucket_cols).count().withColumn("before", bucket_offset)
    )
    numbered_df = salted_df.withColumn(
        "number", row_number().over(Window.partitionBy(bucket_cols).orderBy(key_cols))
    )
    # Already partitioned by bucket. The counts compress so well that Spark would otherwise broadcast far too many rows.
    ranked_df = numbered_df.join(
        buckets_df.hint("shuffle_hash"), bucket_cols
    ).withColumn("rank", expr("before + number - 1"))
    return ranked_df, dict(buckets_df.groupBy("length").sum("count").collect())


def pack_documents(
    documents: DataFrame, encoder: Encoder, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of ``capacity`` tokens using best-fit decreasing.

    Only documents that exceed ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    Returns one row ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids)`` per piece, where ``start``
    is its position in the document, ``offset`` is its position in the sequence, and ``ids`` holds its tokens as bytes
    of ``encoder.dtype``.

    A null text is treated as empty and yields only the end id. Rows with a duplicate or null id are packed like any
    other. Ties in length are broken by a hash of id and piece, so results are reproducible for the same number of
    shuffle partitions.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    encoder.require_id(end_id)
    pieces_df = materialize(_tokenize_into_pieces(documents, encoder, end_id, capacity))
    ranked_df, histogram = _rank_pieces_by_length(pieces_df)

    # Each length creates only a few new groups, and a group's free space halves whenever it is used, so the number of
    # runs is O(capacity * log(capacity)) for any corpus.
    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan_df = documents.sparkSession.createDataFrame(
        pa.table(list(runs.T.copy()), list(SlotRun._fields))
    )
    assigned_df = ranked_df.join(broadcast(plan_df), "length").filter(
        "rank - first_rank BETWEEN 0 AND slots - 1"
    )
    return assigned_df.selectExpr(
        *pieces_df.drop("ids").columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, pieces)``: each sequence's tokens and its pieces' ``(offset, length, doc_id)``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("held"))
        .select(
            "sequence_id",
            aggregate(
                "held", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
            ).alias("ids"),
            transform("held", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
