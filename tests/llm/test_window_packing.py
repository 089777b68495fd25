from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.fillings import (
    enumerate_exact_patterns,
    solve_pattern_counts,
    count_pieces_used,
    plan_packing_strategies,
)
from kithgraph.llm.packing import assemble_sequences
from kithgraph.llm.queries import BYTE_TOKENIZER, filled_windows, table
from kithgraph.llm.window_packing import fill_windows
from tests.llm.corpora import EDGE_CASE_ROWS, crc, documents, library_ids, random_words

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**12]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def get_validated_sequence_lengths(pieces):
    """Assert that sequence ids and piece offsets are contiguous, and return each sequence's token count in id order."""
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(lengths_by_sequence[piece.sequence_id])
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    assert list(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return [sum(lengths) for lengths in lengths_by_sequence.values()]


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 4))
def test_enumerates_each_exact_pattern_once(histogram, depth):
    candidate_lengths = sorted({0, *np.flatnonzero(histogram)}, reverse=True)
    expected = [
        pattern
        for pattern in combinations_with_replacement(candidate_lengths, depth)
        if sum(pattern) == len(histogram) - 1
    ]
    assert sorted(map(tuple, enumerate_exact_patterns(histogram, depth))) == sorted(
        expected
    )


@pytest.mark.parametrize("decay", [0.9, 1.0, 1.05])
def test_pattern_counts_satisfy_least_squares_optimality_conditions(decay):
    histogram = np.append(
        0, np.random.default_rng(0).poisson(5_000 * decay ** np.arange(64))
    )
    patterns = enumerate_exact_patterns(histogram, 3)
    repeats = solve_pattern_counts(patterns, histogram)
    matrix = np.array([np.bincount(pattern, minlength=65) for pattern in patterns]).T[
        1:
    ]
    gradient = (
        (histogram[1:] - matrix @ repeats) / np.maximum(histogram[1:], 1)
    ) @ matrix
    assert repeats.min() >= 0
    assert gradient.max() < 2e-3 and np.abs(gradient[repeats > 0]).max() < 2e-3


def test_exactly_packable_histogram_needs_no_greedy_fallback():
    patterns = np.array([[60, 30, 10], [50, 50, 0], [45, 45, 10], [100, 0, 0]])
    histogram = count_pieces_used(patterns, np.array([700, 20, 33, 5]), 101).astype(int)
    solved, greedy = plan_packing_strategies(histogram, 3)
    assert (sorted(solved), greedy) == (
        [([45, 45, 10], 33), ([50, 50], 20), ([60, 30, 10], 700), ([100], 5)],
        [],
    )


@settings(deadline=None, max_examples=60)
@given(HISTOGRAMS, st.integers(1, 3))
def test_strategies_use_each_piece_exactly_once(histogram, depth):
    (solved, greedy), used_counts = plan_packing_strategies(
        histogram, depth
    ), np.zeros_like(histogram)
    for lengths, repeats in solved + greedy:
        np.add.at(used_counts, lengths, repeats)
    assert used_counts.tolist() == histogram.tolist()
    assert all(sum(strategy.lengths) == len(histogram) - 1 for strategy in solved)
    assert all(
        sum(strategy.lengths) < len(histogram) and strategy.repeats
        for strategy in greedy
    )


@pytest.mark.parametrize("copies", [1, 10**6])
def test_least_squares_fills_nearly_all_windows_with_bounded_plan_size(copies):
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 2048 + 1
    solved, greedy = plan_packing_strategies(
        copies * np.bincount(lengths, minlength=2049), 3
    )
    assert sum(strategy.repeats for strategy in greedy) < 0.02 * sum(
        strategy.repeats for strategy in solved
    )
    assert len(solved + greedy) < 3 * 2048


@pytest.mark.parametrize("max_padding", [0, 100])
def test_each_token_belongs_to_exactly_one_piece(session, encoder, max_padding):
    rng = Random(3)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.choice([3, 16, 17, 18, 60]))))
        for doc_id in range(300)
    ]
    rows += EDGE_CASE_ROWS[:-1]
    packed_df = fill_windows(
        documents(session, rows),
        encoder,
        end_id=1,
        capacity=100,
        max_padding=max_padding,
    )
    pieces = packed_df.collect()
    actual = Counter()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*library_ids(BYTE_TOKENIZER, text), 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in pieces:
        ids = np.frombuffer(piece.ids, encoder.dtype).tolist()
        assert (piece.length, piece.ids_crc32) == (len(ids), crc(ids))
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    assert actual == expected

    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) == 100 and min(lengths[:-1]) >= 100 - max_padding
    assert all(piece.start % 100 == 0 for piece in pieces) == (max_padding == 100)
    assert [
        len(row.ids) // 2 for row in sorted(assemble_sequences(packed_df).collect())
    ] == lengths


def test_unpackable_duplicates_are_split_instead_of_padded(spark, encoder):
    pieces = fill_windows(
        documents(spark, [(7, " a" * 59)] * 51), encoder, end_id=1, capacity=100
    ).collect()
    assert get_validated_sequence_lengths(pieces) == [100] * 30 + [60]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[-1:]], ids=["empty table", "very long text"]
)
def test_packs_empty_or_single_document_input(spark, encoder, rows):
    lengths = get_validated_sequence_lengths(
        fill_windows(documents(spark, rows), encoder, end_id=1).collect()
    )
    assert sum(lengths) == sum(
        len(library_ids(BYTE_TOKENIZER, text)) + 1 for _, text in rows
    )
    assert set(lengths[:-1]) <= {2048}


def test_packs_generated_corpus_with_minimal_padding(spark, data_dir):
    pieces = sorted(filled_windows(spark, f"{data_dir}/sf0.001").collect())
    for doc_id, text in (
        table(spark, f"{data_dir}/sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids, doc_pieces = [*library_ids(BYTE_TOKENIZER, text), 1], [
            piece for piece in pieces if piece.doc_id == doc_id
        ]
        assert [*(piece.start for piece in doc_pieces), len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        assert all(
            piece.ids_crc32 == crc(ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths[:-1]) >= 0.999 * 2048 * len(
        lengths[:-1]
    )
