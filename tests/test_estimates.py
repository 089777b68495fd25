"""Compare sketch-based estimates of friend overlap, active users and age quantiles with exact results."""

import math
import random
from collections import defaultdict

import pytest

from kithgraph.estimates import queries
from kithgraph.estimates.similarity import (
    SKETCH_SIZE,
    estimate_overlap,
    build_friend_sketches,
)
from kithgraph.estimates.summaries import active_users, min_friend_age_quantiles
from kithgraph.sources.logs import EVENT_SCHEMA
from tests.brute_force import Graph
from tests.datasets import at, make_df, make_dirty_tables


def test_overlap_is_exact_for_short_lists(spark, odd_dir):
    graph = Graph.of_dataset(odd_dir)
    requests = {
        (viewer_id, target_id)
        for _, viewer_id, target_id, _ in make_dirty_tables()["pair_requests"]
    }
    valid_pairs = [
        (viewer_id, target_id)
        for viewer_id, target_id in requests
        if None not in (viewer_id, target_id) and viewer_id != target_id
    ]
    expected = sorted((*pair, graph.similarity(*pair)) for pair in valid_pairs)
    assert sorted(queries.approx_request_overlap(spark, odd_dir).collect()) == expected


def test_overlap_of_long_lists_uses_bounded_sketches(spark):
    friend_lists = {
        1: range(6_000),
        2: range(6_000),
        3: range(2_000, 8_000),
        4: range(9_000, 9_500),
    }
    rows = [(user, friend) for user in friend_lists for friend in friend_lists[user]]
    edges_df = make_df(spark, "user_id bigint, friend_id bigint", rows)
    sketches_df = build_friend_sketches(edges_df)
    assert {len(row.sketch) for row in sketches_df.collect()} == {SKETCH_SIZE}
    requests_df = make_df(
        spark,
        "viewer_id bigint, target_id bigint",
        [(1, 2), (1, 3), (3, 1), (1, 4), (1, 5)],
    )
    actual = {
        (viewer_id, target_id): overlap
        for viewer_id, target_id, overlap in estimate_overlap(
            sketches_df, requests_df
        ).collect()
    }
    assert actual == {
        (1, 2): 1,
        (1, 3): pytest.approx(0.5, abs=0.1),
        (3, 1): actual[1, 3],
        (1, 4): 0,
        (1, 5): 0,
    }


def test_rolling_active_users_handle_date_gaps(strained):
    rng = random.Random(0)
    users_by_day = {
        day: rng.sample(range(30_000), rng.choice([1, 40, 5_000]))
        for day in (0, 1, 2, 6, 7, 20, 27, 28, 29, 70)
    }
    events = [
        (0, user, -1, "add", at(days=day, hours=23), at(days=80))
        for day in users_by_day
        for user in users_by_day[day]
    ]
    invalid_events = [
        (1, 5, 5, "add", at(days=40), at(days=40)),
        (2, 5, 6, "add", None, at(days=41)),
    ]

    def expected_count(end_day, window_days):
        users = {
            user
            for day in users_by_day
            if end_day - window_days < day <= end_day
            for user in users_by_day[day]
        }
        return pytest.approx(len(users), rel=0.05, abs=3)

    expected = [
        (
            at(days=day).date(),
            expected_count(day, 1),
            expected_count(day, 7),
            expected_count(day, 28),
        )
        for day in users_by_day
    ]
    assert (
        sorted(
            active_users(
                make_df(strained, EVENT_SCHEMA, events + invalid_events)
            ).collect()
        )
        == expected
    )


def test_age_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    rows = [("North", rng.randrange(-5, 3_000)) for _ in range(20_000)]
    rows += [("north", 7), ("South", 1), ("South", 9), ("South", None), ("West", None)]
    ages_by_state = defaultdict(list)
    for state, age in sorted(row for row in rows if row[1] is not None):
        ages_by_state[state].append(age)
    actual = min_friend_age_quantiles(
        make_df(spark, "state string, min_friend_age bigint", rows).repartition(4)
    ).collect()
    assert len(actual) == 6 * len(ages_by_state)
    for state, pct, count, age in actual:
        assert count == len(ages_by_state[state])
        assert (
            age
            in ages_by_state[state][
                max(count * (pct - 1) // 100 - 1, 0) : math.ceil(
                    count * (pct + 1) / 100
                )
            ]
        )
