from collections import Counter
from random import Random

import pytest

from kithgraph.llm.substrings import level_lengths, remove_repeated_passages
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)


def brute_force_duplicate_spans(rows, window):
    def hash_windows(text):
        words = split_words(text)
        return [
            hash(tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_hash, expected = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_hash.update(dict.fromkeys(hash_windows(text), doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, key in enumerate(hash_windows(text))
            if doc_id is not None and min_doc_id_by_hash[key] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        expected[
            doc_id,
            len(kept_words) + len(removed_positions),
            len(removed_positions),
            " ".join(kept_words),
        ] += 1
    return expected


def corpus(window):
    rng = Random(window)
    passages = [
        random_words(rng, max(1, window + delta)) for delta in (-20, -1, 0, 1, 17, 90)
    ]
    texts = [
        random_words(rng, rng.choice([0, 3, 60]))
        + apply_random_edits(rng, [*rng.choice(passages), "end"], rng.randrange(2))
        for _ in range(70)
    ]
    texts += (
        [random_words(rng, 120, vocabulary=2) for _ in range(10)]
        + [passages[2]] * 30
        + [["again"] * 140] * 2
    )
    texts += [random_words(rng, 60) * 2]
    ids = rng.sample(range(999), 999)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(text))
        for doc_id, text in zip(ids, texts)
    ]
    return [
        *rows,
        *rows[:3],
        *EDGE_CASE_ROWS,
        (None, " ".join(passages[5])),
        (2**62, LONG_TEXT[-2_000:]),
    ]


@pytest.mark.parametrize(
    ("is_cramped", "window"), [(False, 50), (True, 50), (True, 9), (False, 1)]
)
def test_matches_brute_force(is_cramped, window, spark, cramped, side_by_side):
    def check(is_cramped, window):
        rows = corpus(window)
        result = remove_repeated_passages(
            documents(cramped if is_cramped else spark, rows), window
        ).collect()
        actual = Counter(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                " ".join(split_words(row.kept_text)),
            )
            for row in result
        )
        assert actual == brute_force_duplicate_spans(rows, window)
        assert {(row.chunk, row.size, row["a.b"]) for row in result} == {("mine",) * 3}

    side_by_side(check)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\ty  a\nb c  z\n")]
    docs_df = documents(spark, rows).selectExpr(
        "*", "array(1) AS others", "now() AS home", "NULL AS row"
    )
    deduped_row = remove_repeated_passages(docs_df, 3).filter("doc_id = 2").first()
    assert (deduped_row.text, deduped_row.kept_text, deduped_row.removed_spans) == (
        rows[1][1],
        " x\ty  z\n",
        [(2, 3)],
    )
    assert (deduped_row.others, deduped_row.row) == ([1], None)


def test_preserves_extra_columns_of_any_name_and_type(spark):
    extra_columns = (
        "1 AS `a``b`",
        "INTERVAL '1-2' YEAR TO MONTH AS span",
        "map(1, array(INTERVAL '3' MONTH)) AS spans",
    )
    docs_df = documents(spark, [(1, "a b c")]).selectExpr("*", *extra_columns)
    cleaned_df = remove_repeated_passages(docs_df, 3)
    select_exprs = ("`a``b`", "string(span)", "string(spans)")
    assert set(cleaned_df.dtypes) >= set(docs_df.dtypes)
    assert (
        cleaned_df.selectExpr(*select_exprs).collect()
        == docs_df.selectExpr(*select_exprs).collect()
    )


def test_lengths_double_at_each_level():
    assert [level_lengths(window) for window in (1, 9, 50, 200)] == [
        [1],
        [4],
        [8, 16, 32],
        [8, 16, 32, 64, 128],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_documents_shorter_than_window_are_unchanged(spark, rows):
    assert row_multiset(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
    ) == {(doc_id, 0): 1 for doc_id, _ in rows}
