"""Check on adversarial networks that materialized row counts grow more slowly than in an all-pairs plan."""

from collections import Counter
from contextlib import contextmanager
from itertools import combinations, pairwise, permutations
from math import comb
from random import Random
from unittest.mock import patch

import pytest

from kithgraph import settings
from kithgraph.analytics.ties import mutual_friend_cohesion
from kithgraph.estimates.similarity import similar_friend_lists
from kithgraph.graph.cliques import close_knit_groups
from kithgraph.plans.scratch import Snapshot
from tests.brute_force import build_network_and_graph


@contextmanager
def stored_row_counts():
    counts, original_init = [], Snapshot.__init__

    def init_and_record_count(snapshot, *args, **kwargs):
        original_init(snapshot, *args, **kwargs)
        counts.append(snapshot.count)

    with patch.object(Snapshot, "__init__", init_and_record_count):
        yield counts


def test_similarity_row_count_is_subquadratic_with_only_popular_ids(spark):
    rng, max_row_counts = Random(0), []
    for num_users in (2_000, 4_000):
        friend_lists = [
            frozenset(rng.sample(range(-60, 0), rng.randrange(6, 13)))
            for _ in range(num_users)
        ]
        friend_lists += [friend_lists[0]] * 3 + [
            friends - {min(friends)} for friends in friend_lists[:20]
        ]
        network, _ = build_network_and_graph(
            spark,
            [
                (user, friend)
                for user, friends in enumerate(friend_lists)
                for friend in friends
            ],
        )
        with stored_row_counts() as counts:
            actual = similar_friend_lists(network).select("user_a", "user_b").collect()
        max_row_counts.append(max(counts))

        bitmasks = enumerate(
            sum(1 << -friend for friend in friends) for friends in friend_lists
        )
        pairs = combinations(bitmasks, 2)
        expected = [
            (a, b)
            for (a, x), (b, y) in pairs
            if 5 * (x & y).bit_count() >= 3 * (x | y).bit_count()
        ]
        assert sorted(actual) == expected
    assert max_row_counts[1] < 2.5 * max_row_counts[0]


@pytest.mark.parametrize("holders", [1, 2])
def test_similarity_row_count_is_subquadratic_with_popular_and_rare_ids(spark, holders):
    max_row_counts = []
    for num_users in (1_000, 2_000):
        # Each rare id appears in one list, or in two lists that share no other rare id.
        pool_offsets = (
            [(0, 0), (0, 1), (1, 0), (1, 2)]
            if holders == 2
            else [(pool, 0) for pool in range(4)]
        )
        rare_ids = [
            [
                10**6 * (pool + 1) + (user + offset) % num_users
                for pool, offset in pool_offsets
            ]
            for user in range(num_users)
        ]
        friend_lists = [{*range(-6, 0), *ids} for ids in rare_ids]
        friend_lists.append(friend_lists[7] - {-1})
        network, _ = build_network_and_graph(
            spark,
            [
                (user, friend)
                for user, friends in enumerate(friend_lists)
                for friend in friends
            ],
        )
        with stored_row_counts() as counts:
            assert similar_friend_lists(network).collect() == [(7, num_users, 9, 0.9)]
        max_row_counts.append(max(counts))
    assert max_row_counts[1] < 2.5 * max_row_counts[0]


@pytest.mark.parametrize("size", [80, pytest.param(200, marks=pytest.mark.exhaustive)])
def test_large_clique_row_count_is_bounded_by_triangle_count(spark, size):
    network, _ = build_network_and_graph(spark, list(permutations(range(size), 2)))
    with stored_row_counts() as counts:
        cohesion = Counter(row[2:] for row in mutual_friend_cohesion(network).collect())
        assert close_knit_groups(network).collect() == [(list(range(size)), size)]
    assert cohesion == {(size - 2, comb(size - 2, 2), 0, 1.0): comb(size, 2)}
    assert max(counts) <= 3 * comb(size, 3)


@pytest.mark.parametrize("block_ids", [64, 4_096])
def test_cohesion_of_two_hubs_with_mutual_friends_spanning_multiple_pages(
    block_ids, spark, side_by_side
):
    def check_cohesion(block_size):
        session = spark.newSession()
        session.conf.set(settings.BLOCK_IDS.key, block_size)
        hub_edges = [(hub, friend) for hub in (-1, -2) for friend in range(700)]
        network, _ = build_network_and_graph(
            session, [(-1, -2), (-2, -1), *hub_edges, *pairwise(range(600))]
        )
        assert mutual_friend_cohesion(network).collect() == [
            (-2, -1, 700, 599, 100, 599 / comb(700, 2))
        ]

    side_by_side(check_cohesion)
