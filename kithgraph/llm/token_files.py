"""Store a corpus as a single stream of token ids, in binary files that support random access to any token.

A store is a folder of token files (see :mod:`kithgraph.llm.addressable_codes`) plus a Parquet manifest that records
each file's offset in the stream. Every task attempt writes to unique file names, and the manifest lists only files from
the attempt that Spark commits, so executor loss and speculative execution cannot corrupt a store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, expr, xxhash64

from kithgraph.functions.arrays import (
    columns,
    counts_to_offsets,
    run_offsets,
    slice_by_weight,
)
from kithgraph.llm.addressable_codes import TokenFile, write_token_file
from kithgraph.llm.frames import WorkerCachedBroadcast
from kithgraph.llm.shared_files import RangedFile, resolve_filesystem
from kithgraph.llm.texts import iter_batch_slices
from kithgraph.llm.tokenizing import Encoder
from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import salted_join
from kithgraph.sources.files import (
    hadoop_path,
    publish,
    require_complete,
    require_new_folders,
)

_TOKENS_PER_BATCH = 2**20
_TOKENS_PER_TASK = 2**26
# Positions are bucketed into pages of this many tokens so that they can be matched to files with an equi-join.
_PAGE_TOKENS = 2**20


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the CRC-32 of each row of token ids, encoded as little-endian unsigned 32-bit integers."""
    ids_uint32 = ids.astype("<u4", copy=False)
    return pa.array(
        [zlib.crc32(ids_uint32[start:stop]) for start, stop in pairwise(offsets)],
        pa.int64(),
    )


def open_token_file(uri: str) -> TokenFile:
    """Open a token file for a full scan. Files on a mounted file system are memory-mapped; others are downloaded."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return TokenFile(source.read_buffer())


def read_tokens(source: pa.NativeFile, positions: np.ndarray) -> np.ndarray:
    """Return the token ids at ``positions`` in an open token file, using range reads of only the required pages."""
    ranged_file = RangedFile(source)
    return TokenFile(ranged_file.content, ranged_file.fetch).at(positions)


def _iter_file_contents(
    source: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    buffer, token_count = [], 0

    def concat_buffer() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, ids, counts = zip(*buffer)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(ids),
            counts_to_offsets(np.concatenate(counts)),
        )

    for batch in source:
        for row_slice in iter_batch_slices(
            batch["text"], min(file_tokens, _TOKENS_PER_BATCH)
        ):
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            buffer.append((batch["doc_id"][row_slice], ids, np.diff(offsets)))
            token_count += len(ids)
            if token_count >= file_tokens:
                yield concat_buffer()
                buffer, token_count = [], 0
    if buffer:
        yield concat_buffer()


def _write_partition(
    source: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WorkerCachedBroadcast[Encoder],
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    (filesystem, path), partition_id, attempt_id = (
        resolve_filesystem(folder),
        TaskContext.get().partitionId(),
        uuid.uuid4().hex[:12],
    )
    for file_index, (doc_ids, ids, offsets) in enumerate(
        _iter_file_contents(source, encoder.get(), end_id, file_tokens)
    ):
        name = f"tokens-{partition_id:07d}-{file_index:05d}-{attempt_id}.dac"
        with filesystem.open_output_stream(f"{path}/{name}") as sink:
            write_token_file(sink, doc_ids, ids, offsets)
        yield pa.record_batch(
            {
                "file": [name],
                "part": [partition_id],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(ids)],
            }
        )


def _add_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's ``start`` offset in the stream. The unpartitioned window only processes one row per task."""
    partition_sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offsets = partition_sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("base")
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("file")
    ) - col("n_tokens")
    return files.join(partition_offsets, "part").select(
        "file", (col("base") + local_offset).alias("start"), "n_tokens", "n_documents"
    )


def _read_documents(
    source: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in source for row in batch.to_pylist()):
        file = open_token_file(f"{folder}/{entry['file']}")
        for row_slice in slice_by_weight(np.diff(file.offsets), _TOKENS_PER_BATCH):
            file_offsets = file.offsets[row_slice.start : row_slice.stop + 1]
            ids = file.between(file_offsets[0], file_offsets[-1])
            offsets = file_offsets - file_offsets[0]
            rows = {
                "doc_id": file.doc_ids[row_slice],
                "start": entry["start"] + file_offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": compute_checksums(ids, offsets),
            }
            if with_ids:
                rows["ids"] = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            yield pa.record_batch(rows)


def _read_positions(
    source: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    for batch in source:
        positions, file_starts = columns(batch, "position", "start")
        for start, stop in pairwise(run_offsets(file_starts)):
            with filesystem.open_input_file(f"{path}/{batch['file'][start]}") as file:
                ids = read_tokens(file, positions[start:stop] - file_starts[start])
            yield pa.record_batch(
                {"position": positions[start:stop], "token_id": ids.view(np.int32)}
            )


class TokenStore:
    """A token store in ``folder``, which executors must be able to open with Arrow (a mount, HDFS, S3 or GCS)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        filesystem, path = hadoop_path(spark, folder)
        self.folder = filesystem.makeQualified(path).toString()

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        encoder: Encoder,
        end_id: int,
        file_tokens: int = 2**22,
    ) -> TokenStore:
        """Tokenize and write all documents in ascending ``doc_id`` order, appending ``end_id`` to each.

        ``folder`` must not exist. Files roll over at a document boundary soon after reaching ``file_tokens`` tokens.

        Null text is treated as empty and produces only ``end_id``. Rows with the same id are all written, ordered by
        text hash, and rows with a null id come last. Texts are never truncated. Empty input produces an empty store.
        """
        spark = documents.sparkSession
        encoder.require_id(end_id)
        require_new_folders(spark, folder)
        store = cls(spark, folder)
        filesystem, path = hadoop_path(spark, store.folder)
        filesystem.mkdirs(path)

        rows = documents.select(
            col("doc_id").cast("bigint"), col("text").cast("string")
        )
        sorted_rows = rows.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        broadcast_encoder = WorkerCachedBroadcast(spark, encoder)
        write_fn = partial(
            _write_partition,
            folder=store.folder,
            encoder=broadcast_encoder,
            end_id=end_id,
            file_tokens=file_tokens,
        )
        files = Snapshot(
            sorted_rows.mapInArrow(
                write_fn,
                "file string, part bigint, n_documents bigint, n_tokens bigint",
            )
        )
        publish(_add_start_offsets(files.rows), f"{store.folder}/manifest")
        files.discard()
        return store

    def manifest(self) -> DataFrame:
        """Return ``(file, start, n_tokens, n_documents)`` for each file in the stream."""
        require_complete(self._spark, f"{self.folder}/manifest")
        return self._spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode the files into ``(doc_id, start, n_tokens, ids_crc32)`` per document, plus ``ids`` if ``with_ids``."""
        files = self.manifest()
        token_count = files.agg(F.sum("n_tokens")).first()[0] or 0
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, token_count // _TOKENS_PER_TASK
        )
        schema = (
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
            + ", ids array<int>" * with_ids
        )
        read_fn = partial(_read_documents, folder=self.folder, with_ids=with_ids)
        return files.repartition(num_partitions).mapInArrow(read_fn, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``(position, token_id)`` for each row whose ``position`` is within the stream."""
        pages = expr(
            f"sequence(start DIV {_PAGE_TOKENS}, (start + n_tokens - 1) DIV {_PAGE_TOKENS})"
        )
        files = self.manifest().withColumn("page", explode(pages))
        requested = positions.selectExpr(
            "CAST(position AS bigint)", f"position DIV {_PAGE_TOKENS} AS page"
        )
        matched = salted_join(requested, files, "page").filter(
            "position - start BETWEEN 0 AND n_tokens - 1"
        )
        sorted_matches = matched.select(
            "position", "file", "start"
        ).sortWithinPartitions("position")
        return sorted_matches.mapInArrow(
            partial(_read_positions, folder=self.folder),
            "position bigint, token_id int",
        )
