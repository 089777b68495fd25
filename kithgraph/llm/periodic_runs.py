"""Find and collapse periodic runs of repeated words, such as those produced by a text generator stuck in a loop.

Runs are found with a suffix automaton, which costs microseconds per word. Within a run, every bigram recurs once per
period, so no run can span a bigram that is rare in its text. Texts are therefore split at rare bigrams first, which
misses no runs and breaks ordinary prose into spans too short to contain one.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kithgraph.functions.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    mix64,
    counts_to_offsets,
    owners,
    row_sums,
)
from kithgraph.llm.frames import unique_column_name, text_udf
from kithgraph.llm.suffix_automaton import Run, find_runs
from kithgraph.llm.texts import TextBuffer, WordSpans

_RESULT_FIELDS = {
    "kept_text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
}


def _find_candidate_spans(
    words: WordSpans, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return the ``(start, stop)`` word ranges that contain no rare bigram and are long enough for a run.

    Bigrams are counted by hash. Collisions can only overestimate a count, so no run is missed.
    """
    hashes = words.hashes()
    doc_idx = owners(words.offsets).view(np.uint64)
    bucket_bits = len(words).bit_length() + 1
    buckets = (
        mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:] + doc_idx[1:])
        >> 64 - bucket_bits
    ).view(np.int64)
    is_frequent = (np.bincount(buckets)[buckets] >= min_exponent - 1) & (
        doc_idx[:-1] == doc_idx[1:]
    )
    bounds = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    return bounds[bounds[:, 1] - bounds[:, 0] >= min_length]


def _runs(words: WordSpans, min_length: int, min_exponent: int) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in all texts, using batch-wide word indices."""
    runs = []
    for start, stop in _find_candidate_spans(words, min_length, min_exponent).tolist():
        span_words = (
            words.texts.data[words.starts[start] : words.stops[stop - 1]]
            .tobytes()
            .split()
        )
        runs += [
            run._replace(start=start + run.start)
            for run in find_runs(span_words, min_length, min_exponent)
        ]
    return np.array(runs, np.int64).reshape(-1, len(Run._fields)).T.copy()


def _collapse_runs_in_batch(
    text: pa.Array, min_length: int, min_exponent: int
) -> pa.Array:
    words = WordSpans.of(text)
    starts, lengths, periods = _runs(words, min_length, min_exponent)
    run_offsets = np.searchsorted(starts, words.offsets)
    runs = pa.StructArray.from_arrays(
        [starts - words.offsets[owners(run_offsets)], lengths, periods], Run._fields
    )

    # Runs can overlap and nest, so each one removes only the words that earlier runs have not already removed.
    order = np.argsort(starts + periods)
    drop_stops = np.maximum.accumulate((starts + lengths)[order])
    drop_starts = np.maximum((starts + periods)[order], np.append(0, drop_stops)[:-1])
    texts = words.texts
    byte_starts = words.stops[drop_starts - 1]
    byte_stops = words.stops[drop_stops - 1]
    kept_bytes = texts.data[~interval_mask(byte_starts, byte_stops, len(texts.data))]
    results = [
        TextBuffer(
            kept_bytes,
            texts.offsets - counts_to_offsets(byte_stops - byte_starts)[run_offsets],
        ).to_arrow(pa.string()),
        np.diff(words.offsets),
        row_sums(drop_stops - drop_starts, run_offsets),
        pa.ListArray.from_arrays(run_offsets, runs),
    ]
    return pa.StructArray.from_arrays(results, list(_RESULT_FIELDS))


def collapse_runs(
    documents: DataFrame, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Find every periodic run of words and collapse it to its first period.

    A run is a span of at least ``min_length`` words that repeats its smallest period at least ``min_exponent`` times
    and cannot be extended in either direction. Words are split on ASCII whitespace and compared exactly. Returns
    ``documents`` with ``runs``, ``n_words``, ``n_removed`` and ``kept_text`` added. ``runs`` is a list of
    ``(start, length, period)`` measured in words, zero-based and ordered by start and period. ``kept_text`` preserves
    the original spacing and omits every word that lies after the first period of any run.

    A null text is treated as empty and has no runs. Rows are processed independently of their ids, so nothing is
    shuffled and duplicate rows are all returned. Each text is processed in full by a single task, regardless of its
    length, which needs about 400 bytes per word of its longest repetitive span.
    """
    if min_length < 2 or min_exponent < 2:
        raise ValueError("min_length and min_exponent must be at least 2")
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in _RESULT_FIELDS.items()
    )
    collapse_udf = text_udf(
        partial(
            _collapse_runs_in_batch, min_length=min_length, min_exponent=min_exponent
        ),
        schema,
    )
    temp_name = unique_column_name(documents, "results")
    # Mark the UDF as nondeterministic; otherwise a filter on its results makes Spark evaluate it twice.
    collapsed_df = documents.withColumn(
        temp_name, collapse_udf.asNondeterministic()(col("text").cast("string"))
    )
    return collapsed_df.withColumns(
        {field: col(temp_name)[field] for field in _RESULT_FIELDS}
    ).drop(temp_name)
