from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from kithgraph.llm.lines import LineIndex, remove_common_lines
from kithgraph.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    row_multiset,
    documents,
    random_words,
)

FOOTER = "This footer was made up and stands under most pages."
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    expected = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 5
            or doc_id in (None, max(doc_ids_by_line[normalize(line)]))
        ]
        expected[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return expected


def corpus():
    rng = Random(2)
    line_pool = [" ".join(random_words(rng, 9)) for _ in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "\U0001f600" * 39,
        "",
    ] * 3

    def sample_line():
        line = rng.choice([FOOTER, *rng.sample(line_pool, 2)])
        return rng.choice([line, f" {line}\r", line.encode().upper().decode()])

    rows = [
        (doc_id, "\n".join(sample_line() for _ in range(rng.randrange(1, 9))))
        for doc_id in range(-20, 100)
    ]
    below_threshold_rows = [
        (doc_id, "y" * 50) for doc_id in (200, 200, 201, 202, 203, None)
    ]
    return [
        *rows,
        *rows[-3:],
        *below_threshold_rows,
        *EDGE_CASE_ROWS,
        (None, FOOTER),
        (150, f"{FOOTER}\n" * 300),
    ]


def test_matches_brute_force(session):
    result_df = remove_common_lines(documents(session, corpus()))
    assert row_multiset(result_df, *RESULT_COLUMNS) == brute_force(corpus())
    assert result_df.filter(
        "surplus != 'mine' OR results != 'mine' OR digest != 'mine'"
    ).isEmpty()


def test_small_index_lookup_avoids_shuffle(spark):
    changed_df = remove_common_lines(documents(spark, corpus())).filter("n_dropped > 0")
    plan = changed_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_fingerprints_reject_unindexed_lines(session):
    common_lines = "\n".join(f"{FOOTER} {i}" for i in range(100))
    index = LineIndex.build(
        documents(session, [(doc_id, common_lines) for doc_id in range(5)])
    )
    unindexed_lines = common_lines.replace("footer", "header")
    result_df = index.remove_common_lines(
        documents(session, [(9, f"{FOOTER} 7\n{unindexed_lines}")])
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == {(9, 101, 1, unindexed_lines): 1}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short\n")]])
def test_corpus_without_long_lines_is_unchanged(spark, rows):
    assert row_multiset(
        remove_common_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize("count", [1, 2, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high, low = np.divmod(np.arange(count, dtype=np.uint64), 300)
    perfect_hash = PerfectHash.build(high, low)
    assert np.array_equal(np.sort(perfect_hash.slots(high, low)), np.arange(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256
