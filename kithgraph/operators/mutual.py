"""Mutual friends of directly connected users.

A pair's mutual friends are the ids that appear in both users' lists. A one-way pair, in which only one user lists the
other, has no mutual friends but still gets a row in every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, lit, size

from kithgraph.functions.ids import empty_id_array
from kithgraph.operators.adjacency import PAIR_KEYS, is_two_way
from kithgraph.operators.lists import (
    FriendLists,
    count_shared,
    intersect_details,
    intersect_friend_lists,
    pair_friend_lists,
)
from kithgraph.operators.network import Network, join_pair_attributes
from kithgraph.operators.profiles import friend_details
from kithgraph.plans.ranking import DEFAULT_K, top_k
from kithgraph.plans.scratch import materialize


def two_way_lists(network: Network) -> DataFrame:
    """Join both users' friend lists to every pair linked in both directions."""
    return pair_friend_lists(network.two_way_pairs, network.friend_lists)


def mutual_friends_of(pairs: DataFrame, lists: FriendLists) -> DataFrame:
    """Return ``(user_a, user_b, mutual_friends)`` for the given canonical pairs, with ids sorted ascending."""
    two_way = intersect_friend_lists(
        pair_friend_lists(pairs.filter(is_two_way()).select(PAIR_KEYS), lists)
    )
    return two_way.union(
        pairs.filter(~is_two_way()).select(*PAIR_KEYS, empty_id_array())
    )


def mutual_friends(network: Network) -> DataFrame:
    """Return ``(user_a, user_b, mutual_friends)`` for every pair, with ids sorted ascending."""
    return mutual_friends_of(network.pairs, network.friend_lists)


def count_mutual_friends(network: Network) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` for every pair, without building the mutual-friend lists."""
    one_way = network.one_way_pairs.withColumn("mutual_count", lit(0))
    return count_shared(two_way_lists(network), "mutual_count").unionByName(one_way)


def pair_list_sizes(network: Network) -> DataFrame:
    """Return ``(user_a, user_b, list_count, size_a, size_b, shared_count)`` for every pair.

    A user's list counts towards a pair only if it contains the other user. A one-way pair therefore has one list, a
    null size for the other user, and a ``shared_count`` of 0.
    """
    sizes = materialize(network.links.groupBy("user_id").agg(count("*").alias("size")))
    two_way = count_shared(
        pair_friend_lists(network.pairs.filter(is_two_way()), network.friend_lists)
    )
    shared_counts = two_way.unionByName(
        network.pairs.filter(~is_two_way()).withColumn("shared_count", lit(0))
    )
    return join_pair_attributes(shared_counts, sizes, network.hubs).selectExpr(
        *PAIR_KEYS,
        "bigint(a_lists_b) + bigint(b_lists_a) AS list_count",
        "IF(a_lists_b, size_a, NULL) AS size_a",
        "IF(b_lists_a, size_b, NULL) AS size_b",
        "shared_count",
    )


def mutual_counts(mutual: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` from precomputed lists, such as those in a stored report."""
    return mutual.select(
        *PAIR_KEYS, size("mutual_friends").cast("bigint").alias("mutual_count")
    )


def top_mutual_pairs(counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` pairs with the most mutual friends, breaking ties by ascending ids."""
    return top_k(counts, "mutual_count", PAIR_KEYS, k)


def mutual_friend_details(network: Network, profiles: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, details)`` for every pair, with the name and state of each mutual friend with a profile.

    Profiles are joined once per link and stored with the lists. Only ids are shuffled to the pairs, which keeps text
    out of the largest shuffle.
    """
    lists = FriendLists(
        network.links, friend_details(network.links, profiles, network.hubs)
    )
    two_way = intersect_details(pair_friend_lists(network.two_way_pairs, lists))
    return two_way.union(network.one_way_pairs.withColumn("details", array()))
