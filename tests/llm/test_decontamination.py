from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.decontamination import decontaminate, find_leaks
from kithgraph.llm.edit_search import (
    ItemIndex,
    RandomWalks,
    substring_edit_distance,
    size_band,
    walks_for_recall,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    apply_random_edits,
    make_df,
    random_words,
)
from tests.test_growth import stored_row_counts


def dp_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def build_index(items):
    walk_counts = {
        band: walks_for_recall(band, 0.2, 0.99)
        for band in {size_band(len(item)) for item in items}
    }
    return ItemIndex(pa.array(map(" ".join, items)), 0.2, walk_counts)


def benchmark(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == dp_edit_distance(pattern, text)


@pytest.mark.parametrize("size", [5, 12, 40, 150])
def test_meets_target_recall_at_max_edit_distance(size):
    rng = Random(size)
    items = [random_words(rng, size) for _ in range(300)]
    edited_items = [apply_random_edits(rng, item, size // 5) for item in items]
    texts = [
        random_words(rng, i % 3) + edited + random_words(rng, i % 2)
        for i, edited in enumerate(edited_items)
    ]
    matches = build_index(items).search(pa.array(map(" ".join, texts)))
    assert sum(i in leaks for i, leaks in enumerate(matches)) >= 0.98 * len(items)


@pytest.mark.parametrize("size", [15, 25, 50, 100, 150])
@pytest.mark.parametrize(
    ("before", "after"), [(0, 30), (30, 30), (30, 0), (0, 0), (1, 0)]
)
def test_finds_items_with_contiguous_deletion_at_any_position(size, before, after):
    rng, n_deleted = Random(size), size // 5
    items = [random_words(rng, size) for _ in range(100)]
    index = build_index(items)
    for start in (0, n_deleted // 2, 2 * n_deleted, size - n_deleted):
        texts = [
            random_words(rng, before)
            + item[:start]
            + item[start + n_deleted :]
            + random_words(rng, after)
            for item in items
        ]
        matches = index.search(pa.array(map(" ".join, texts)))
        assert sum(i in leaks for i, leaks in enumerate(matches)) >= 0.98 * len(items)
        assert matches[0] == {0: dp_edit_distance(items[0], texts[0])}


def test_mixed_length_items_are_calibrated_and_embedded_on_executors(spark):
    rng = Random(2)
    items = [
        random_words(rng, size)
        for size in [*range(1, 40), *range(290, 310), 1_000, 2_000]
    ]
    truncated_items = {
        item_id: items[item_id][len(items[item_id]) // 5 :]
        for item_id in (20, 45, 59, 60)
    }
    corpus_df = documents(
        spark,
        [(item_id, " ".join(words)) for item_id, words in truncated_items.items()],
    )
    driver_calls = []
    with patch.object(
        RandomWalks,
        "embed",
        lambda *args, embed=RandomWalks.embed: driver_calls.append(1) or embed(*args),
    ):
        actual = find_leaks(
            corpus_df, benchmark(spark, enumerate(map(" ".join, items)))
        ).collect()
    assert all((row.doc_id, len(items[row.doc_id]) // 5) in row.leaks for row in actual)
    assert not driver_calls


def test_finds_items_in_scripts_without_spaces(spark):
    items = [
        "请问这条河流最后流入哪一片海洋",
        "この川はどの海に流れますか",
        "แม่น้ำสายนี้ไหลลงทะเลใด",
    ]
    texts = [
        f"前面的话{items[0]}后面的话",
        f"問題{items[1].replace('川', '河')}です",
        f"คำถาม{items[2]}ครับ",
        "这条河流很长",
    ]
    actual = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    ).collect()
    assert [row.leaks for row in sorted(actual)] == [[(0, 0)], [(1, 1)], [(2, 0)], []]


def test_multi_pass_search_materializes_only_matches(cramped):
    rng = Random(3)
    items = [" ".join(random_words(rng, 20)) for _ in range(20)]
    corpus_df = documents(
        cramped,
        [(doc_id, " ".join(random_words(rng, 30))) for doc_id in range(50)]
        + [(50, items[0])],
    )
    with stored_row_counts() as counts:
        assert (
            decontaminate(corpus_df, benchmark(cramped, enumerate(items))).count() == 50
        )
    assert len(counts) > 2 and max(counts) == 1


def test_distances_are_exact_with_small_vocabulary():
    rng = Random(4)
    items = [random_words(rng, rng.randrange(1, 18), vocabulary=4) for _ in range(25)]
    texts = [random_words(rng, rng.randrange(90), vocabulary=4) for _ in range(80)]
    actual = build_index(items).search(pa.array(map(" ".join, texts)))
    actual = {
        (text_id, *leak)
        for text_id, leaks in enumerate(actual)
        for leak in leaks.items()
    }
    distances = {
        (t, i, dp_edit_distance(item, text))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        (text_id, item_id, distance)
        for text_id, item_id, distance in distances
        if distance <= len(items[item_id]) // 5
    }
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)
    assert all(distance for *_, distance in expected - actual)


def test_flags_and_removes_only_contaminated_documents(session):
    rng = Random(1)
    items = [random_words(rng, 20) for _ in range(20)]
    cases = {
        1: (" ".join(items[1]), ((1, 0),)),
        2: ("Before: “" + "!!\n".join(items[2]).upper() + "”", ((2, 0),)),
        3: (
            " ".join([*items[3][:5], "x", *items[3][7:], "and", *items[4]]),
            ((3, 2), (4, 0)),
        ),
        5: (f"{LONG_TEXT} {' '.join(items[5])}", ((5, 0),)),
        6: (" ".join(items[6][:10]), ()),
        7: (" ".join(items[6][10:]), ()),
        8: (" ".join(reversed(items[8])), ()),
    }
    corpus_df = documents(
        session,
        [(doc_id, text) for doc_id, (text, _) in cases.items()] + EDGE_CASE_ROWS,
    )
    benchmark_df = benchmark(
        session,
        [
            *enumerate(map(" ".join, items)),
            (1, " ".join(items[1])),
            (30, None),
            (31, "?!"),
        ],
    )
    actual = find_leaks(corpus_df, benchmark_df).select("doc_id", "leaks").collect()
    assert len(actual) == len(cases) + len(EDGE_CASE_ROWS)
    expected = {doc_id: leaks for doc_id, (_, leaks) in cases.items() if leaks}
    assert {row.doc_id: tuple(row.leaks) for row in actual if row.leaks} == expected
    assert row_multiset(decontaminate(corpus_df, benchmark_df)) == row_multiset(
        corpus_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 5)")
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        decontaminate(documents(spark, [(1, "a b")]), benchmark(spark, [])).count() == 1
    )
    assert (
        decontaminate(
            documents(spark, [(1, "a b")]), benchmark(spark, [(1, "")])
        ).count()
        == 1
    )
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).collect() == []
    )
