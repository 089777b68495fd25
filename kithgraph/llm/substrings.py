"""Substring deduplication: remove passages that occur in an earlier document, using level-wise prefix doubling.

Each window of the target length has an anchor: the position, among its leading words, where the 8-gram with the
smallest hash starts (winnowing). The anchor depends only on the window's words, so equal windows have equal anchors and
adjacent windows usually share one. A window can only be a duplicate if the n-gram at its anchor is also a duplicate.

The 8-gram at each anchor is counted across the corpus. Repeated ones are extended to 16 words and counted again, and so
on until no candidates remain or the next length would not fit in the window. Each level keeps only the passages that
contain candidates, and the last level compares the remaining windows in full. Pruning causes no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    YearMonthIntervalType,
)

from kithgraph.functions.arrays import (
    columns,
    interval_mask,
    mix64,
    counts_to_offsets,
    flatten_list_column,
    concat_ranges,
    row_sums,
    run_offsets,
)
from kithgraph.llm.chunks import CHUNK_SCHEMA, ChunkStore, LookupFn, serialize_chunk
from kithgraph.llm.texts import TextBuffer, WindowHasher, WordSpans
from kithgraph.plans.scratch import materialize_and_clean_up

# Shorter n-grams repeat by chance so often that counting them would prune few candidates.
_SEED_WORDS = 8
_RESULT_SCHEMA = (
    "kept_text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<first_word: bigint, n_words: bigint>>"
)


def level_lengths(window: int) -> list[int]:
    """Return the n-gram length for each level. The longest leaves at least a third of the window for the anchor."""
    powers = [2**exponent for exponent in range(max(1, 2 * window // 3).bit_length())]
    return [length for length in powers if length >= _SEED_WORDS] or powers[-1:]


class _CandidateWindows:
    """Candidate duplicate windows in a chunk of passages. At the first level, each passage is a whole document."""

    def __init__(self, passages: pa.Table, window: int):
        self.passages, self.window = passages, window
        self.words = WordSpans.of(passages["text"])
        self.hash = WindowHasher(self.words)
        if "is_candidate" in passages.column_names:
            self.firsts = np.flatnonzero(
                flatten_list_column(passages["is_candidate"])[0].to_numpy(
                    zero_copy_only=False
                )
            )
            self.words_before = passages["first_word"].to_numpy()
        else:
            counts = (
                np.maximum(np.diff(self.words.offsets) - window + 1, 0)
                * passages["doc_id"].is_valid().to_numpy()
            )
            self.firsts = concat_ranges(self.words.offsets[:-1], counts)
            self.words_before = np.zeros(len(passages), np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors in order, and the number of consecutive candidates that share each one."""
        lengths = level_lengths(self.window)
        positions = np.arange(len(self.words) - lengths[0] + 1)
        min_keys = self.hash(positions, lengths[0]) >> 32 << 32 | positions.view(
            np.uint64
        )
        width = 1
        target_width = self.window - lengths[-1] + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        anchors = min_keys[self.firsts].astype(np.uint32)
        group_offsets = run_offsets(anchors)
        return anchors[group_offsets[:-1]].astype(np.int64), np.diff(group_offsets)

    def names(self, anchors: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram at each anchor. Anchor hashes are biased low, so they are remixed to avoid bucket skew."""
        return mix64(self.hash(anchors, length))

    def passage_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, "right") - 1

    def doc_ids(self) -> np.ndarray:
        return self.passages["doc_id"].to_numpy()[self.passage_of(self.firsts)]

    def spans(
        self, window_starts: np.ndarray
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Merge overlapping windows and return each span's document location, start in the chunk, and length."""
        group_starts = np.flatnonzero(
            np.diff(window_starts, prepend=-self.window) >= self.window
        )
        starts = window_starts[group_starts]
        lengths = (
            np.maximum.reduceat(window_starts, group_starts) + self.window - starts
        )
        passage_indices = self.passage_of(starts)
        first_word = (
            self.words_before[passage_indices]
            + starts
            - self.words.offsets[passage_indices]
        )
        locations = self.passages.select(["doc_id", "home", "row"]).take(
            passage_indices
        )
        return (
            locations.append_column("first_word", pa.array(first_word)),
            starts,
            lengths,
        )


def _anchor_hashes(passages: pa.Table, window: int, length: int) -> np.ndarray:
    candidates = _CandidateWindows(passages, window)
    return candidates.names(candidates.anchors()[0], length)


def _filter_repeated_candidates(
    passages: pa.Table, count_of: LookupFn, window: int, length: int
) -> pa.Table:
    """Return the passages covering the candidates whose anchor n-gram of ``length`` words occurs more than once."""
    candidates = _CandidateWindows(passages, window)
    words, (anchors, windows_per_anchor) = candidates.words, candidates.anchors()
    window_starts = candidates.firsts[
        np.repeat(count_of(candidates.names(anchors, length)) > 1, windows_per_anchor)
    ]
    locations, starts, lengths = candidates.spans(window_starts)
    is_candidate = np.zeros(len(words), bool)
    is_candidate[window_starts] = True
    text = words.texts.extract(
        words.starts[starts], words.stops[starts + lengths - 1]
    ).to_arrow(pa.binary())
    flags = pa.LargeListArray.from_arrays(
        counts_to_offsets(lengths), is_candidate[concat_ranges(starts, lengths)]
    )
    return serialize_chunk(
        locations.append_column("text", text).append_column("is_candidate", flags)
    )


def _hash_full_windows(
    passages: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    candidates = _CandidateWindows(passages, window)
    partition_keys = candidates.hash(candidates.firsts, window) + candidates.hash(
        candidates.firsts, (window + 1) // 2
    )
    return (
        partition_keys,
        candidates.hash(candidates.firsts, window),
        candidates.doc_ids(),
    )


def _find_duplicate_spans(
    passages: pa.Table, earliest: np.ndarray, window: int
) -> pa.Table:
    candidates = _CandidateWindows(passages, window)
    locations, _, lengths = candidates.spans(
        candidates.firsts[earliest < candidates.doc_ids()]
    )
    return locations.append_column("n_words", pa.array(lengths))


def _find_repeated_spans(corpus: ChunkStore, window: int) -> DataFrame:
    """Return ``(chunk, row, first_word, n_words)`` for each span to remove."""
    passages, lengths = corpus, level_lengths(window)
    anchors_per_word = 2 / (window - lengths[-1] + 2)
    for length in lengths:
        if not passages:
            break
        hash_fn, filter_fn = (
            partial(fn, window=window, length=length)
            for fn in (_anchor_hashes, _filter_repeated_candidates)
        )
        previous = passages
        passages = ChunkStore(
            passages.with_counts(hash_fn, filter_fn, CHUNK_SCHEMA, anchors_per_word)
        )
        if previous is not corpus:
            previous.discard()
    spans = passages.with_minima(
        partial(_hash_full_windows, window=window),
        partial(_find_duplicate_spans, window=window),
        "doc_id bigint, home bigint, row bigint, first_word bigint, n_words bigint",
    )
    return spans.drop("doc_id").withColumnRenamed("home", "chunk")


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove each span and its trailing whitespace from the text."""
    words = WordSpans.of(rows["text"])
    spans = spans.sort_by([("row", "ascending"), ("first_word", "ascending")])
    texts, (row_indices, first_word, lengths) = words.texts, columns(
        spans, "row", "first_word", "n_words"
    )
    span_starts = words.offsets[row_indices] + first_word
    span_offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
    word_starts = np.append(words.starts, len(texts.data))
    starts = word_starts[span_starts]
    stops = np.minimum(
        word_starts[span_starts + lengths], texts.offsets[row_indices + 1]
    )
    kept_bytes = texts.data[~interval_mask(starts, stops, len(texts.data))]
    span_structs = pa.StructArray.from_arrays(
        [first_word, lengths], ["first_word", "n_words"]
    )
    results = {
        "kept_text": TextBuffer(
            kept_bytes, texts.offsets - counts_to_offsets(stops - starts)[span_offsets]
        ).to_arrow(pa.string()),
        "n_words": np.diff(words.offsets),
        "n_removed": row_sums(lengths, span_offsets),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, span_structs),
    }
    return pa.table({"others": rows["others"], "text": rows["text"], **results})


def _to_arrow_compatible_type(data_type: DataType) -> DataType:
    """Recursively replace year-month intervals, which Spark cannot pass to Python, with strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_arrow_compatible_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_arrow_compatible_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            _to_arrow_compatible_type(data_type.keyType),
            _to_arrow_compatible_type(data_type.valueType),
        )
    return StringType() if isinstance(data_type, YearMonthIntervalType) else data_type


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared by hash, without normalisation. Windows are matched against the
    original input. Returns ``documents`` with ``kept_text`` (original spacing preserved), ``n_words``, ``n_removed``
    and ``removed_spans``, a list of zero-based ``(first_word, n_words)``.

    Null text is treated as empty. Texts shorter than the window and repeats within a document are kept. Rows with the
    same id are not deduplicated against each other and are all returned. Rows with a null id are excluded from
    matching. Each text is processed in full by a single task, regardless of length.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    passthrough_schema = documents.drop("text").schema.toNullable()
    passthrough = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in passthrough_schema.names)
    ).cast(_to_arrow_compatible_type(passthrough_schema))
    rows = documents.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        passthrough.alias("others"),
    )
    corpus = ChunkStore.pack(rows)
    spans = materialize_and_clean_up(
        documents.sparkSession, lambda: _find_repeated_spans(corpus, window)
    )
    schema = StructType(
        [*rows.select("others", "text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    # Passthrough timestamps arrive in the session time zone and must be returned in UTC, hence the cast.
    arrow_schema = to_arrow_schema(schema)
    cleaned = corpus.with_messages(
        spans,
        lambda chunk, chunk_spans: _remove_spans(chunk, chunk_spans).cast(arrow_schema),
        schema,
    )
    restored_schema = documents.drop(*cleaned.columns[1:]).schema.toNullable()
    restored_cols = (
        col("others")[field.name].cast(field.dataType).alias(field.name)
        for field in restored_schema
    )
    return cleaned.select(*restored_cols, *cleaned.columns[1:])
