from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.jaccard import drop_near_duplicates, group_near_duplicates
from kithgraph.llm.linking import find_component_roots
from kithgraph.llm.prefix_filter import SetTile, prefix_length
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    row_multiset,
    documents,
    apply_random_edits,
    make_df,
    random_words,
    connected_components,
    split_words,
)


def brute_force(rows, width, percent, count_links):
    def get_shingles(text):
        words = split_words(ascii_lower(text or ""))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left, right):
        return left and 100 * len(left & right) >= percent * (
            len(left) + len(right) - len(left & right)
        )

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    rows_with_id = [row for row, doc_id in enumerate(ids) if doc_id is not None]
    links = [
        (a, b)
        for a, b in combinations(rows_with_id, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = connected_components(ids, [(ids[a], ids[b]) for a, b in links])
    n_links = Counter(row for link in links for row in link)
    results = [
        (doc_id, len(shingle_sets[row]), component_ids[doc_id], n_links[row])
        for row, doc_id in enumerate(ids)
    ]
    return Counter(result if count_links else result[:-1] for result in results)


def corpus(seed):
    """Generate near-duplicates around the threshold, a sliding-window chain, exact duplicates and small-vocabulary texts."""
    rng = Random(seed)
    originals = [random_words(rng, count) for count in (20, 60, 100, 100)]
    stream = random_words(rng, 400)
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(1, 4))
        for _ in range(120)
    ]
    texts += [stream[start : start + 70] for start in range(0, 300, 5)] + [
        originals[3]
    ] * 40
    texts += [random_words(rng, rng.randrange(1, 70), vocabulary=2) for _ in range(120)]
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(-99, 999), 999), texts)
    ]
    extra_edge_cases = [
        *enumerate(["One  TWO", "one two\n", "É", "é", LONG_TEXT[99:]], 1_000),
        (None, "one two"),
    ]
    return rows + extra_edge_cases + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("is_cramped", "width", "percent", "count_links"),
    [
        (False, 4, 85, False),
        (True, 5, 80, False),
        (False, 5, 80, True),
        (True, 4, 85, True),
    ],
)
def test_matches_brute_force(
    is_cramped, width, percent, count_links, spark, cramped, side_by_side
):
    def check(is_cramped, width, percent, count_links):
        rows = corpus(width)
        session = cramped if is_cramped else spark
        groups_df = group_near_duplicates(
            documents(session, rows), width, percent / 100, count_links
        )
        assert row_multiset(groups_df) == brute_force(rows, width, percent, count_links)

    side_by_side(check)


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c"),
        (4, ""),
        (5, ""),
        (None, "a b c d"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), shingle_words=1, threshold=0.8
    )
    assert deduped_df.columns == documents(spark, rows).columns
    assert row_multiset(deduped_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (1, 3, 4, 5, None)
    }


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_table_has_no_groups(count_links, spark):
    assert (
        group_near_duplicates(documents(spark, []), count_links=count_links).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=12),
    st.integers(3, 10),
)
def test_similar_pair_is_found_in_exactly_one_tile(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    match_counts = Counter()
    for tile_id in range(3):
        rows = []
        for set_id, elements in enumerate(map(sorted, sets)):
            shared = np.array(elements, np.uint64)
            positions = np.flatnonzero(
                shared[: prefix_length(len(shared), threshold)] % 3 == tile_id
            )
            rows.append(
                {
                    "size": len(shared),
                    "shared": shared.tobytes(),
                    "positions": positions,
                }
                | dict.fromkeys(("set_id", "label"), set_id)
                | dict.fromkeys(("probes", "indexed", "is_prober"), True)
            )
        match_counts.update(
            SetTile(pa.Table.from_pylist(rows), threshold)
            .similar_to(0, np.ones(len(sets), bool))
            .tolist()
        )
    assert match_counts == {
        n: 1
        for n, other in enumerate(sets)
        if len(sets[0] & other) >= threshold * len(sets[0] | other)
    }


def test_finds_component_roots_of_long_chains_and_hubs(spark):
    ids = Random(1).sample(range(-500, 500), 400)
    links = [
        *zip(ids[:200], ids[1:200]),
        *((max(ids[200:]), other) for other in ids[200:]),
    ]
    expected = {
        pair: 1
        for pair in connected_components(ids, links).items()
        if pair[0] != pair[1]
    }
    assert (
        row_multiset(
            find_component_roots(
                make_df(spark, links, node=pa.int64(), parent=pa.int64())
            )
        )
        == expected
    )
