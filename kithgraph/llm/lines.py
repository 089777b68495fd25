"""Remove lines shared by many documents, using a compact index of all distinct lines.

The index is sharded by line hash. Within a shard, a minimal perfect hash maps each line to a slot in a fingerprint
array and a document count array, so each line takes about seven bytes and its text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kithgraph.functions.arrays import (
    columns,
    counts_to_offsets,
    owners,
    flatten_list_column,
    row_sums,
    run_offsets,
)
from kithgraph.llm.frames import WorkerCachedBroadcast, unique_column_name, text_udf
from kithgraph.llm.perfect_hash import NO_SLOT, PerfectHash
from kithgraph.llm.shared_files import is_reachable, resolve_filesystem
from kithgraph.llm.texts import iter_batch_slices
from kithgraph.plans.scratch import Snapshot, materialize_and_clean_up
from kithgraph.settings import BROADCAST_BYTES, Setting

# Target number of lines per shard when building the index, and per task when probing a shard.
SHARD_LINES = Setting("spark.kithgraph.llm.shardLines", 2**19)

MAX_COUNT = 2**16 - 1
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_HASHED_SCHEMA = "doc_id bigint, digest bigint, line bigint, high bigint, low bigint"
_SHARD_SCHEMA = (
    "shard bigint, probes bigint, level_bits array<bigint>, words binary, fingerprints binary, counts binary,"
    " keepers binary"
)
_RESULT_SCHEMA = "kept_text string, n_lines bigint, n_dropped bigint"


class _LineBatch:
    """The lines of a batch of texts, stored as a ragged array."""

    def __init__(self, text: pa.Array):
        lines_per_doc = [
            doc.split(b"\n")
            for doc in text.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        self.lines = [line for lines in lines_per_doc for line in lines]
        self.offsets = counts_to_offsets([len(lines) for lines in lines_per_doc])

    def hashed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and both hash halves of the normalized lines with at least ``min_chars`` code points."""
        keys = [line.strip().lower() for line in self.lines]
        is_long = [
            len(key[: 4 * min_chars].translate(None, _UTF8_CONTINUATIONS)) >= min_chars
            for key in keys
        ]
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, compress(keys, is_long))), "<i8"
        )
        return (
            np.flatnonzero(is_long),
            hash_halves[::2].copy(),
            hash_halves[1::2].copy(),
        )

    def without(self, drop_indices: np.ndarray) -> pa.Array:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        kept_texts = [
            b"\n".join(compress(self.lines[a:b], keep_mask[a:b]))
            for a, b in pairwise(self.offsets)
        ]
        results = [
            pa.array(kept_texts, pa.binary()).view(pa.string()),
            np.diff(self.offsets),
            row_sums(~keep_mask, self.offsets),
        ]
        return pa.StructArray.from_arrays(
            results, ["kept_text", "n_lines", "n_dropped"]
        )


def _fingerprints(high: np.ndarray) -> np.ndarray:
    return (high >> 32).astype("<u4")


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low, doc_counts, max_doc_ids, probe_counts = columns(
        lines, "high", "low", "documents", "keeper", "probes"
    )
    perfect_hash = PerfectHash.build(high.view(np.uint64), low.view(np.uint64))
    slot_order = np.argsort(
        perfect_hash.slots(high.view(np.uint64), low.view(np.uint64))
    )
    shard = {
        "shard": lines["shard"][0].as_py(),
        "probes": int(probe_counts.sum()),
        "level_bits": perfect_hash.level_bits,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": _fingerprints(high[slot_order]).tobytes(),
        "counts": np.minimum(doc_counts[slot_order], MAX_COUNT).astype("<u2").tobytes(),
        "keepers": max_doc_ids[slot_order][doc_counts[slot_order] > 1]
        .astype("<i8")
        .tobytes(),
    }
    return pa.Table.from_pylist([shard])


class _Shard:
    """A deserialized index shard. The id of the document that keeps a line is stored only for shared lines."""

    def __init__(self, row: dict):
        self._function = PerfectHash(
            np.frombuffer(row["words"], "<u8"), row["level_bits"]
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self._counts = np.frombuffer(row["counts"], "<u2")
        self._keepers = np.frombuffer(row["keepers"], "<i8")
        self._kept_slots = np.flatnonzero(self._counts > 1)

    def surplus(
        self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return the indices of lines that occur in at least ``min_documents`` documents and are kept by another."""
        slots = self._function.slots(high.view(np.uint64), low.view(np.uint64))
        is_indexed = (slots != NO_SLOT) & (
            self._fingerprints[slots] == _fingerprints(high)
        )
        common_idx = np.flatnonzero(is_indexed & (self._counts[slots] >= min_documents))
        return common_idx[
            self._keepers[np.searchsorted(self._kept_slots, slots[common_idx])]
            != doc_ids[common_idx]
        ]


class _LazyShardIndex:
    """All shards of a small index, loaded lazily by each worker from the shared folder."""

    def __init__(self, folder: str):
        self._folder, self._shards = folder, None

    def shards(self) -> dict[int, _Shard]:
        if self._shards is None:
            filesystem, path = resolve_filesystem(self._folder)
            rows = pq.read_table(
                path, filesystem=filesystem, use_threads=False
            ).to_pylist()
            self._shards = {row["shard"]: _Shard(row) for row in rows}
        return self._shards


def _drop_lines_by_local_index(
    text: pa.Array,
    doc_id: pa.Array,
    index: WorkerCachedBroadcast[_LazyShardIndex],
    shard_count: int,
    min_chars: int,
    min_documents: int,
) -> pa.Array:
    lines = _LineBatch(text)
    shards = index.get().shards()
    line_idx, high, low = lines.hashed(min_chars)
    doc_idx = owners(lines.offsets)[line_idx]
    doc_ids = doc_id.fill_null(0).to_numpy()[doc_idx]
    shard_ids = high % shard_count
    shard_order = np.argsort(shard_ids)
    is_duplicate = np.zeros(len(line_idx), bool)
    for start, stop in pairwise(run_offsets(shard_ids[shard_order])):
        probes = shard_order[start:stop]
        if shard := shards.get(shard_ids[probes[0]]):
            is_duplicate[
                probes[
                    shard.surplus(
                        high[probes], low[probes], doc_ids[probes], min_documents
                    )
                ]
            ] = True
    return lines.without(
        line_idx[
            is_duplicate & doc_id.is_valid().to_numpy(zero_copy_only=False)[doc_idx]
        ]
    )


def _drop_lines_by_number(text: pa.Array, line_numbers: pa.Array) -> pa.Array:
    lines, (numbers, offsets) = _LineBatch(text), flatten_list_column(line_numbers)
    return lines.without(lines.offsets[owners(offsets)] + numbers.to_numpy())


def _text_column() -> Column:
    return col("text").cast("string")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row of hashes per long line. ``digest`` distinguishes different texts that share an id."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                lines = _LineBatch(batch["text"][batch_slice])
                line_idx, high, low = lines.hashed(min_chars)
                doc_idx = owners(lines.offsets)[line_idx]
                keys = {
                    name: batch[name][batch_slice].take(doc_idx)
                    for name in ("doc_id", "digest")
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "line": line_idx - lines.offsets[doc_idx],
                        "high": high,
                        "low": low,
                    }
                )

    keyed_df = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64(_text_column()).alias("digest"),
        _text_column(),
    )
    return keyed_df.filter("doc_id IS NOT NULL").mapInArrow(
        hash_partition, _HASHED_SCHEMA
    )


def _apply_text_edit(
    documents: DataFrame, edit_fn: Callable[..., pa.Array], arg_col: Column
) -> DataFrame:
    """Add the results of ``edit_fn(text, arg_col)``. ``explode`` stops a later filter from re-evaluating the UDF."""
    temp_name = unique_column_name(documents, "results")
    results = text_udf(edit_fn, _RESULT_SCHEMA)(_text_column(), arg_col)
    fields = {
        name: col(temp_name)[name] for name in ("kept_text", "n_lines", "n_dropped")
    }
    return (
        documents.withColumn(temp_name, explode(array(results)))
        .withColumns(fields)
        .drop(temp_name)
    )


@dataclass(frozen=True)
class LineIndex:
    """An index of the document count and largest document id for each long line in a corpus.

    It can also be applied to documents outside the corpus: the fingerprint check gives unseen lines a false positive
    rate of one in 2**32.
    """

    shards: Snapshot
    shard_count: int
    min_chars: int

    @classmethod
    def build(cls, documents: DataFrame, min_chars: int = 40) -> LineIndex:
        spark = documents.sparkSession
        line_hashes = Snapshot(
            _hash_lines(documents, min_chars).select("high", "low", "doc_id")
        )
        shard_count = max(
            math.ceil(line_hashes.count / SHARD_LINES.get(spark)),
            2 * spark.sparkContext.defaultParallelism,
        )
        per_doc_counts_df = line_hashes.rows.groupBy("high", "low", "doc_id").count()
        line_stats_df = per_doc_counts_df.groupBy("high", "low").agg(
            count("*").alias("documents"),
            F.max("doc_id").alias("keeper"),
            F.sum("count").alias("probes"),
        )
        by_shard = line_stats_df.withColumn("shard", pmod("high", shard_count)).groupBy(
            "shard"
        )
        shard_bytes = sum(
            octet_length(name)
            for name in ("words", "fingerprints", "counts", "keepers")
        )
        shards = line_hashes.replace(
            by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), size=F.sum(shard_bytes)
        )
        return cls(shards, shard_count, min_chars)

    def remove_common_lines(
        self, documents: DataFrame, min_documents: int = 5
    ) -> DataFrame:
        """Remove common lines using this index. See :func:`remove_common_lines` for details.

        If the index fits in ``spark.kithgraph.broadcastBytes``, every worker loads all of it and nothing is shuffled.
        Otherwise the line hashes are shuffled to their shards and the line numbers to drop are joined back. Both
        strategies give the same result.
        """
        if not 2 <= min_documents <= MAX_COUNT:
            raise ValueError(
                f"min_documents must be from 2 to {MAX_COUNT}, not {min_documents}"
            )
        spark = documents.sparkSession
        if (self.shards.metrics["size"] or 0) > BROADCAST_BYTES.get(
            spark
        ) or not is_reachable(self.shards.path):
            duplicates_df = materialize_and_clean_up(
                spark, lambda: self._probe_at_shards(documents, min_documents)
            )
            temp_name = unique_column_name(documents, "surplus")
            duplicates_col = col(temp_name)
            join_condition = (col("doc_id") == duplicates_col["doc_id"]) & (
                xxhash64(_text_column()) == duplicates_col["digest"]
            )
            joined_df = documents.join(
                duplicates_df.select(struct("*").alias(temp_name)),
                join_condition,
                "left",
            )
            return _apply_text_edit(
                joined_df, _drop_lines_by_number, duplicates_col["lines"]
            ).drop(temp_name)
        drop_lines = partial(
            _drop_lines_by_local_index,
            index=WorkerCachedBroadcast(spark, _LazyShardIndex(self.shards.path)),
            shard_count=self.shard_count,
            min_chars=self.min_chars,
            min_documents=min_documents,
        )
        return _apply_text_edit(documents, drop_lines, col("doc_id").cast("bigint"))

    def _probe_at_shards(self, documents: DataFrame, min_documents: int) -> DataFrame:
        """Find the line numbers to drop. Shards skewed by very common lines are replicated and their probes salted."""

        def probe_shard(shard_table: pa.Table, probes: pa.Table) -> pa.Table:
            duplicate_idx = _Shard(shard_table.to_pylist()[0]).surplus(
                *columns(probes, "high", "low", "doc_id"), min_documents
            )
            return probes.select(["doc_id", "digest", "line"]).take(duplicate_idx)

        replica_count = ceil(
            col("probes") / (2 * SHARD_LINES.get(documents.sparkSession))
        )
        replicas_df = self.shards.rows.withColumn(
            "copy", explode(sequence(lit(0), replica_count - 1))
        )
        probes_df = (
            _hash_lines(documents, self.min_chars)
            .withColumn("shard", pmod("high", self.shard_count))
            .join(
                self.shards.rows.select("shard", replica_count.alias("copies")), "shard"
            )
            .withColumn(
                "copy", pmod(xxhash64("doc_id", "digest", "line"), col("copies"))
            )
        )
        cogrouped = replicas_df.groupBy("shard", "copy").cogroup(
            probes_df.groupBy("shard", "copy")
        )
        duplicates_df = cogrouped.applyInArrow(
            probe_shard, "doc_id bigint, digest bigint, line bigint"
        )
        return duplicates_df.groupBy("doc_id", "digest").agg(
            collect_set("line").alias("lines")
        )


def remove_common_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop lines that occur in ``min_documents`` or more documents from all but the document with the largest id.

    Texts are split on line feeds. Lines are compared by hash after normalization, which strips leading and trailing
    ASCII whitespace and lowercases A-Z. Lines with fewer than ``min_chars`` code points after normalization are always
    kept. Returns ``documents`` with ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped`` added.

    A null or empty text counts as one empty line. Rows that share an id count as one document, and all are returned.
    Rows with a null id are not counted and keep all their lines. Each text is processed in full by a single task,
    regardless of its length.
    """
    return LineIndex.build(documents, min_chars).remove_common_lines(
        documents, min_documents
    )
