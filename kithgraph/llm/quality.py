"""Score document quality by treating each document as a bag of passages, with attention learned from document labels.

A document-level label does not say which passages are low quality. Attention pooling learns this, so a few bad
passages can determine the score instead of being averaged out over a long text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from kithgraph.functions.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    owners,
    pack_binary_rows,
    concat_ranges,
    slice_by_weight,
    unpacked,
)
from kithgraph.llm.attention import AttentionModel
from kithgraph.llm.frames import bounded_sample, text_udf
from kithgraph.llm.texts import BATCH_BYTES, TextBuffer, WordSpans
from kithgraph.plans.scratch import Snapshot

PASSAGE_WORDS = 96

_LENGTH_BINS, _WORD_BINS = 16, 64
FEATURE_COUNT = 256 + _LENGTH_BINS + _WORD_BINS + 3


def _split_into_passages(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text evenly into the fewest passages of up to ``PASSAGE_WORDS`` words. A blank text is one passage."""
    words = WordSpans.of(text)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    offsets = counts_to_offsets(passage_counts)
    passage_idx = concat_ranges(0, passage_counts)
    doc_idx = owners(offsets)
    starts = words.texts.offsets[doc_idx]
    is_not_first = passage_idx > 0
    starts[is_not_first] = words.starts[
        (
            words.offsets[doc_idx]
            + passage_idx * word_counts[doc_idx] // passage_counts[doc_idx]
        )[is_not_first]
    ]
    return (
        TextBuffer(words.texts.data, np.append(starts, len(words.texts.data))).to_arrow(
            pa.binary()
        ),
        offsets,
    )


def _sqrt_normalized_histograms(
    bins: np.ndarray, offsets: np.ndarray, bin_count: int
) -> np.ndarray:
    """Return the square root of the normalized histogram of each row of a ragged array."""
    sizes = np.diff(offsets)
    flat_bins = np.repeat(np.arange(0, len(sizes) * bin_count, bin_count), sizes)
    flat_bins += bins
    counts = np.bincount(flat_bins, minlength=len(sizes) * bin_count).reshape(
        -1, bin_count
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None], dtype=np.float32)


def _compute_repetition_ratio(
    hashes: np.ndarray, passage_idx: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    sorted_keys = np.sort(passage_idx << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=len(sizes)
    ) / np.maximum(sizes, 1)


def _extract_passage_features(passages: pa.Array) -> np.ndarray:
    """Return histograms of bytes, word lengths and hashed words, word and bigram repetition ratios, and the length."""
    words = WordSpans.of(passages)
    hashes = words.hashes()
    passage_idx = owners(words.offsets)
    sizes = np.diff(words.offsets)
    bigram_starts = np.flatnonzero(passage_idx[:-1] == passage_idx[1:])
    features = [
        _sqrt_normalized_histograms(words.texts.data, words.texts.offsets, 256),
        _sqrt_normalized_histograms(
            np.minimum(words.stops - words.starts, _LENGTH_BINS) - 1,
            words.offsets,
            _LENGTH_BINS,
        ),
        _sqrt_normalized_histograms(
            (hashes % _WORD_BINS).view(np.int64), words.offsets, _WORD_BINS
        ),
        _compute_repetition_ratio(hashes, passage_idx, sizes),
        _compute_repetition_ratio(
            hashes[bigram_starts] * GOLDEN_RATIO_64 + hashes[bigram_starts + 1],
            passage_idx[bigram_starts],
            sizes,
        ),
        sizes / PASSAGE_WORDS,
    ]
    return np.column_stack(features).astype(np.float16)


def _compute_in_batches(passages: pa.Array, compute_fn) -> np.ndarray:
    weights = np.diff(TextBuffer.of(passages).offsets) + FEATURE_COUNT
    return np.concatenate(
        [
            compute_fn(_extract_passage_features(passages[batch_slice]))
            for batch_slice in slice_by_weight(weights, BATCH_BYTES)
        ]
    )


def _packed_features(text: pa.Array) -> pa.Array:
    passages, offsets = _split_into_passages(text)
    return pack_binary_rows(
        _compute_in_batches(passages, np.ravel), offsets * FEATURE_COUNT
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 12_000,
    sample_bytes: int = 48 * 2**20,
) -> AttentionModel:
    """Train a model on the documents with a ``(doc_id, quality)`` row in ``labels``, where 1 is good and 0 is bad.

    Training runs on the driver, on whole documents sampled by the hash of their ids: at most ``sample_documents``
    documents and ``sample_bytes`` of text in total. Features are derived from the text only.

    Null labels and ids are ignored, and multiple labels for one id are averaged. Every row with a labelled id is a
    training example. If there are no examples, the model scores every document 0.5.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    texts_df = documents.select("doc_id", col("text").cast("string"))
    doc_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + FEATURE_COUNT).alias(
        "size"
    )
    labelled = Snapshot(
        texts_df.groupBy("doc_id")
        .agg(doc_bytes)
        .join(targets, "doc_id")
        .filter(col("size") <= sample_bytes)
    )

    sampled_df = bounded_sample(
        labelled.rows, labelled.count, sample_documents, "doc_id"
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(xxhash64("doc_id")))
    within_budget_df = sampled_df.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= sample_bytes
    )
    features_df = texts_df.join(broadcast(within_budget_df), "doc_id").select(
        xxhash64("doc_id", "text").alias("place"),
        "target",
        text_udf(_packed_features, "binary")("text").alias("features"),
    )
    examples = features_df.toArrow().sort_by("place")
    labelled.discard()

    features, offsets = unpacked(examples["features"], np.float16)
    targets = examples["target"].to_numpy().astype(np.float32)
    return AttentionModel.fit(
        features.reshape(-1, FEATURE_COUNT), offsets // FEATURE_COUNT, targets
    )


def _quality_score_column(model: AttentionModel) -> Column:
    def score_batch(text: pa.Array) -> pa.Array:
        passages, offsets = _split_into_passages(text)
        pooled = model.pool(
            _compute_in_batches(
                passages, lambda features: model.encode(features.astype(np.float64))
            ),
            offsets,
        )
        attention = pa.ListArray.from_arrays(
            offsets, pooled.attention.astype(np.float32)
        )
        # Round off floating-point noise that depends on how rows are batched.
        return pa.StructArray.from_arrays(
            [pooled.scores.round(9), attention], ["score", "attention"]
        )

    return text_udf(score_batch, "score double, attention array<float>")(
        col("text").cast("string")
    )


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and per-passage ``attention`` weights to ``documents``, without a shuffle.

    All passages are used, regardless of the length of the text. A null text is scored as an empty string. A row's score
    depends only on its text, so duplicate rows and null ids need no special handling.
    """
    result_col = _quality_score_column(model)
    return documents.withColumns(
        {name: result_col[name] for name in ("score", "attention")}
    )


def filter_by_quality(
    documents: DataFrame, model: AttentionModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows of ``documents`` that score at least ``min_score``, unchanged."""
    return documents.filter(_quality_score_column(model)["score"] >= min_score)
