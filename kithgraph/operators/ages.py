"""Compute the age of each user's youngest friend and rank users by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.adjacency import LINK_KEYS
from kithgraph.operators.network import join_friend_attributes
from kithgraph.plans.ranking import DEFAULT_K, top_k
from kithgraph.plans.skew import HotKeys


def friend_ages(
    edges: DataFrame, ages: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``(user_id, friend_id, age)`` for every edge, where ``age`` is the friend's age, or null if unknown."""
    hot_keys = HotKeys.find(edges, "friend_id") if hot_keys is None else hot_keys
    return join_friend_attributes(
        edges, ages.select("user_id", "age"), hot_keys
    ).select(*LINK_KEYS, "age")


def min_friend_age(edges_with_age: DataFrame) -> DataFrame:
    """Return ``(user_id, min_friend_age)``, ignoring unknown ages; null if no friend's age is known."""
    return edges_with_age.groupBy("user_id").agg(F.min("age").alias("min_friend_age"))


def attach_address(users: DataFrame, ages: DataFrame) -> DataFrame:
    """Left join each user's own ``address``; null for users without a profile that has a birth date."""
    return users.join(ages.select("user_id", "address"), "user_id", "left")


def youngest_friends(
    edges: DataFrame, ages: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``(user_id, address, min_friend_age)`` for every user with an edge. Duplicate edges have no effect."""
    min_ages = min_friend_age(friend_ages(edges, ages, hot_keys))
    return attach_address(min_ages, ages).select("user_id", "address", "min_friend_age")


def top_min_friend_age(min_ages: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` users with the highest ``min_friend_age``. Nulls sort last and ties go to the smaller id."""
    return top_k(min_ages, "min_friend_age", ["user_id"], k)
