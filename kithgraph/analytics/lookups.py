"""Lookups for arbitrary user pairs, connected or not. Each distinct pair is computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, explode, lit, size, when

from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.rows import union_all
from kithgraph.functions.text import normalized
from kithgraph.operators.adjacency import PAIR_KEYS
from kithgraph.operators.lists import (
    count_shared,
    intersect_friend_lists,
    pair_friend_lists,
)
from kithgraph.operators.network import Network, join_pair_attributes
from kithgraph.operators.profiles import latest_profiles, parse_birth_dates
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys

REQUEST_COLUMNS = ["request_id", "viewer_id", "target_id"]


def is_valid_user_pair() -> Column:
    """Return a non-null boolean column that is true when a request's user ids are both non-null and different."""
    return (col("viewer_id") != col("target_id")).eqNullSafe(True)


class PairRequests:
    """Deduplicated requests with ``viewer_id`` and ``target_id``, and the unordered user pairs they reference."""

    def __init__(self, requests: DataFrame):
        self.rows = materialize(requests.distinct())
        self._asking = self.rows.filter(is_valid_user_pair()).select(
            "*", *ordered_pair("viewer_id", "target_id")
        )
        self.hot_users = HotKeys.find_among(self._asking, *PAIR_KEYS)
        self.pairs = self._asking.select(PAIR_KEYS).distinct()

    @property
    def unanswerable(self) -> DataFrame:
        return self.rows.filter(~is_valid_user_pair())

    def answer(self, pair_results: DataFrame) -> DataFrame:
        """Left join the valid requests to ``pair_results`` on the pair keys."""
        hot_pairs = (
            HotKeys.find(self._asking, PAIR_KEYS) if self.hot_users else HotKeys()
        )
        return hot_pairs.join(self._asking, pair_results, PAIR_KEYS, "left").drop(
            *PAIR_KEYS
        )


def requested_shared_friends(network: Network, requests: DataFrame) -> DataFrame:
    """Return each request's shared friend ids, their count, and whether the users are linked in either direction.

    All three columns are null if the request does not reference two different users.
    """
    lookups = PairRequests(requests.select(REQUEST_COLUMNS))
    shared = intersect_friend_lists(
        pair_friend_lists(lookups.pairs, network.friend_lists, lookups.hot_users),
        "shared",
    )
    pair_results = shared.join(network.pairs, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        col("shared").alias("shared_friends"),
        size("shared").cast("bigint").alias("shared_count"),
        col("a_lists_b").isNotNull().alias("is_pair"),
    )
    return union_all([lookups.answer(pair_results), lookups.unanswerable])


def requested_pair_distance(network: Network, requests: DataFrame) -> DataFrame:
    """Return ``hops`` for each request: the shortest path length between the two users, or null if not within 3.

    Users are two hops apart if their neighbour lists overlap. For three hops, the lower-degree user is expanded and
    the same check is applied to each of their neighbours. Two-hop neighbourhoods are never materialized.
    """
    lookups = PairRequests(requests.select(REQUEST_COLUMNS))
    neighbour_lists = network.neighbour_lists
    has_common_neighbour = arrays_overlap("friends_a", "friends_b")

    is_linked = col("a_lists_b").isNotNull().alias("linked")
    flagged_pairs = lookups.pairs.join(network.pairs, PAIR_KEYS, "left").select(
        *PAIR_KEYS, is_linked
    )
    distances = materialize(
        pair_friend_lists(flagged_pairs, neighbour_lists, lookups.hot_users)
        .groupBy(PAIR_KEYS)
        .agg(F.min(when(col("linked"), 1).when(has_common_neighbour, 2)).alias("hops"))
    )

    unresolved = join_pair_attributes(
        distances.filter("hops IS NULL"), network.degrees, lookups.hot_users, "inner"
    )
    expand_from_a = col("degree_a") <= col("degree_b")
    oriented_pairs = unresolved.select(
        when(expand_from_a, col("user_a")).otherwise(col("user_b")).alias("user_id"),
        when(expand_from_a, col("user_b")).otherwise(col("user_a")).alias("user_b"),
    )
    frontier = materialize(
        neighbour_lists.attach(
            oriented_pairs, "user_id", "friends", lookups.hot_users
        ).select(
            col("user_id").alias("start"), explode("friends").alias("user_a"), "user_b"
        )
    )
    paths = pair_friend_lists(
        frontier, neighbour_lists, HotKeys.find_among(frontier, *PAIR_KEYS)
    ).filter(has_common_neighbour)
    three_hop_pairs = (
        paths.select(ordered_pair("start", "user_b"))
        .distinct()
        .withColumn("hops", lit(3))
    )

    invalid_requests = lookups.unanswerable.withColumn(
        "hops", when(col("viewer_id") == col("target_id"), 0)
    )
    return lookups.answer(
        distances.filter("hops IS NOT NULL").unionByName(three_hop_pairs)
    ).unionByName(invalid_requests)


def duplicate_accounts(network: Network, records: DataFrame) -> DataFrame:
    """Return ``(user_id, keeper_id, group_size, shared_count)`` for users with the same name, address and birth date.

    Text matching ignores case and extra whitespace. The smallest id in a group is the canonical account
    (``keeper_id``). Other members are compared only with that account, so the cost is linear in the group size.
    """
    text_columns = ["name", "street", "city", "state"]
    match_keys = [*text_columns, "dob"]
    parsed_records, _ = parse_birth_dates(records)
    profiles = materialize(
        latest_profiles(parsed_records, *match_keys)
        .withColumns({name: normalized(name) for name in text_columns})
        .filter("name != '' AND street != ''")
    )
    groups = materialize(
        profiles.groupBy(match_keys)
        .agg(F.min("user_id").alias("user_a"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    hot_groups = HotKeys.from_counts(groups, match_keys, col("group_size"))
    members = hot_groups.join(profiles, groups, match_keys).select(
        "user_a", col("user_id").alias("user_b"), "group_size"
    )
    hot_canonical_ids = (
        HotKeys.from_counts(groups, "user_a", col("group_size"))
        if hot_groups
        else hot_groups
    )
    return count_shared(
        pair_friend_lists(members, network.friend_lists, hot_canonical_ids)
    ).select(
        col("user_b").alias("user_id"),
        col("user_a").alias("keeper_id"),
        "group_size",
        when(col("user_a") != col("user_b"), col("shared_count")).alias("shared_count"),
    )
