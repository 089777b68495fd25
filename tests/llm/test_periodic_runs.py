from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.periodic_runs import collapse_runs
from kithgraph.llm.queries import summarise_runs
from kithgraph.llm.suffix_automaton import find_runs, repeated_suffixes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)


def brute_force_runs(words, min_length, min_exponent):
    """Find periodic runs, trying periods in ascending order so each span is recorded with its smallest period."""
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if pos + period - start >= max(min_length, min_exponent * period):
                    periods.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_run_words(words, runs):
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def summarize_runs(doc_id, words):
    runs = brute_force_runs(words, 6, 4)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_run_words(words, runs)
    )
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth=3):
    """Generate a list of words with nested repeats, some interrupted by a random edit."""
    if not depth:
        return random_words(rng, rng.randrange(1, 4), vocabulary=rng.choice([2, 3, 50]))
    repeated = generate_nested_repeats(rng, depth - 1) * rng.randrange(1, 7)
    return (
        generate_nested_repeats(rng, 0)
        + apply_random_edits(rng, repeated, rng.randrange(2))
        + generate_nested_repeats(rng, 0)[1:]
    )


def fibonacci_word(size):
    previous, word = "a", "ab"
    while len(word) < size:
        previous, word = word, word + previous
    return word[:size]


@settings(deadline=None, max_examples=400)
@given(
    st.text("ab", max_size=70) | st.text("abc", max_size=70),
    st.integers(2, 7),
    st.integers(2, 4),
)
def test_find_runs_matches_brute_force(text, min_length, min_exponent):
    assert find_runs(text, min_length, min_exponent) == brute_force_runs(
        text, min_length, min_exponent
    )


@settings(deadline=None)
@given(st.text("abc", max_size=40))
def test_repeated_suffixes_report_most_recent_occurrence(text):
    for end, previous_end, length in repeated_suffixes(list(text)):
        assert previous_end == text.rfind(text[end - length : end], 0, end - 1) + length


def test_fibonacci_word_has_correct_runs_and_bounded_segment_count():
    assert find_runs(fibonacci_word(700)) == brute_force_runs(fibonacci_word(700), 2, 2)
    assert sum(1 for _ in repeated_suffixes(list(fibonacci_word(2**13)))) < 13 * 2**13


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (2, 2), (10, 3)])
def test_collapses_nested_and_overlapping_runs(spark, min_length, min_exponent):
    rng = Random(min_exponent)
    texts = [
        "".join(
            word + rng.choice([" ", "\n", " \t "])
            for word in generate_nested_repeats(rng)
        )
        for _ in range(150)
    ]
    actual = collapse_runs(
        documents(spark, enumerate(texts)), min_length, min_exponent
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        words = split_words(texts[row.doc_id])
        runs = brute_force_runs(words, min_length, min_exponent)
        assert list(map(tuple, row.runs)) == runs
        assert split_words(row.kept_text) == remove_run_words(words, runs)
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(remove_run_words(words, runs)),
        )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    # Each "la" row would contain a run if runs could cross row boundaries.
    rows = [*EDGE_CASE_ROWS, *((doc_id, "la la la la la") for doc_id in range(40))]
    collapsed_df = collapse_runs(documents(spark, rows))
    assert row_multiset(collapsed_df, "doc_id", "kept_text", "n_removed") == Counter(
        (doc_id, text or "", 0) for doc_id, text in rows
    )
    assert row_multiset(collapsed_df, "results", "`a.b`") == {
        ("mine", "mine"): len(rows)
    }
    assert set(collapsed_df.columns) == {
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "runs",
    }
    assert collapse_runs(documents(spark, [])).collect() == []


def test_long_run_keeps_first_period_and_surrounding_whitespace(spark):
    period = " ".join(LONG_TEXT.split()[:30_000])
    (row,) = collapse_runs(
        documents(spark, [(1, f" first\t{' '.join([period] * 5)}\n\nlast ")])
    ).collect()
    assert (row.runs, row.kept_text) == (
        [(1, 150_000, 30_000)],
        f" first\t{period}\n\nlast ",
    )


def test_summary_reports_earliest_longest_run(spark):
    rng = Random(0)
    rows = [(doc_id, " ".join(generate_nested_repeats(rng))) for doc_id in range(60)]
    rows += [(60, "x " + "a b " * 4 + "c " * 8), (60, None), (None, "\n")]
    expected = Counter(
        summarize_runs(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert row_multiset(summarise_runs(documents(spark, rows))) == expected
