"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.functions.arrays import interval_mask, slice_by_weight
from kithgraph.llm.texts import WindowHasher, WordSpans
from tests.llm.corpora import split_words

WORD_PARTS = [
    "a",
    "b",
    "é",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "abcdefgh",
    "x" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(WORD_PARTS), max_size=25).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = WordSpans.of(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        [word.decode() for word in words.spelled(a, b)]
        for a, b in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [split_words(text) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(texts, length):
    words = WordSpans.of(pa.array(texts, pa.string()))
    starts = np.arange(len(words) - length + 1)
    windows = [tuple(words.spelled(start, start + length)) for start in starts]
    hashes = WindowHasher(words)(starts, length).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_interval_mask_merges_overlapping_intervals():
    assert np.flatnonzero(
        interval_mask(np.array([1, 2, 7]), np.array([4, 5, 8]), 9)
    ).tolist() == [1, 2, 3, 4, 7]


def test_slice_by_weight_isolates_oversized_element():
    assert list(slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
