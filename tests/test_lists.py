"""Tests for splitting friend lists into blocks and intersecting them."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, size

from kithgraph import Dataset, Network
from kithgraph.operators.lists import pair_friend_lists
from kithgraph.operators.mutual import (
    count_mutual_friends,
    mutual_friends,
    two_way_lists,
)
from kithgraph.operators.network import to_bidirectional_edges
from kithgraph.settings import BLOCK_IDS
from tests.brute_force import Graph
from tests.datasets import make_df

NUM_SPOKES = 30_000


@pytest.fixture(scope="module")
def wheel(spark):
    """Build a wheel graph: a ring of users who are all friends with user 0, the hub in half of all pairs."""
    ring_df = spark.range(1, NUM_SPOKES + 1)
    return Network(
        to_bidirectional_edges(
            ring_df.selectExpr(
                f"stack(2, 0L, id, id, id % {NUM_SPOKES} + 1) AS (user_a, user_b)"
            )
        )
    )


def test_hub_list_is_split_into_bounded_blocks_and_never_shuffled_whole(wheel):
    assert wheel.hubs
    max_size_expr = F.max(greatest(size("friends_a"), size("friends_b")))
    row_count, max_list_size = (
        two_way_lists(wheel).agg(count("*"), max_size_expr).first()
    )
    assert row_count <= 4 * NUM_SPOKES
    assert max_list_size < 2 * BLOCK_IDS.default


def test_mutual_friend_counts_with_hub(wheel):
    counts_df = (
        count_mutual_friends(wheel).groupBy(col("user_a") == 0, "mutual_count").count()
    )
    assert sorted(counts_df.collect()) == [
        (False, 1, NUM_SPOKES),
        (True, 2, NUM_SPOKES),
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-2, 8), st.integers(-2, 8)), min_size=50, max_size=120
    )
)
def test_mutual_friends_match_brute_force_on_random_edges(strained, edges):
    network = Network(make_df(strained, "user_id bigint, friend_id bigint", edges))
    actual = sorted(((a, b), ids) for a, b, ids in mutual_friends(network).collect())
    assert actual == sorted(
        Graph([f"{user}\t{friend}" for user, friend in edges]).mutual_friends().items()
    )


def test_pair_friend_lists_include_every_mutual_friend(strained, odd_dir):
    graph = Graph.of_dataset(odd_dir)
    mutual_by_pair = defaultdict(list)
    network = Dataset(strained, odd_dir).network
    for row in pair_friend_lists(network.pairs, network.friend_lists).collect():
        friends_a = set(row.friends_a)
        friends_b = set(row.friends_b)
        if row.whole:
            assert (friends_a, friends_b) == (
                graph.friends[row.user_a],
                graph.friends[row.user_b],
            )
        assert (
            friends_a <= graph.friends[row.user_a]
            and friends_b <= graph.friends[row.user_b]
        )
        mutual_by_pair[row.user_a, row.user_b] += friends_a & friends_b
    expected = {
        (a, b): sorted(graph.friends[a] & graph.friends[b]) for a, b in graph.pairs
    }
    assert {pair: sorted(ids) for pair, ids in mutual_by_pair.items()} == expected
