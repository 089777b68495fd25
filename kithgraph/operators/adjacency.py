"""Conversions between adjacency lists ``(user_id, friends)`` and edges, links and pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    collect_list,
    explode,
    explode_outer,
    size,
    sort_array,
    struct,
    when,
)

from kithgraph.functions.ids import ordered_pair

LINK_KEYS = ["user_id", "friend_id"]
PAIR_KEYS = ["user_a", "user_b"]


def users_with_friends(adjacency: DataFrame) -> DataFrame:
    """Drop rows with an empty friend list. Those users can still appear in other users' lists."""
    return adjacency.filter(size("friends") > 0)


def to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode the friend lists into one row per ``friend_id``, keeping duplicates and self-links."""
    # With a plain explode, Spark would first filter out empty lists, parsing each input line twice.
    exploded = adjacency.withColumn("friend_id", explode_outer("friends")).drop(
        "friends"
    )
    return exploded.filter(col("friend_id").isNotNull())


def drop_self_links(edges: DataFrame) -> DataFrame:
    return edges.filter(col("user_id") != col("friend_id"))


def to_links(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, friend_id)`` links across all rows, excluding self-links."""
    return drop_self_links(to_edges(adjacency)).select(LINK_KEYS).distinct()


def canonical_pairs(edges: DataFrame) -> DataFrame:
    """Return one ``(user_a, user_b, a_lists_b, b_lists_a)`` row per pair of users connected by an edge."""
    is_a_to_b = col("user_id") < col("friend_id")
    return (
        drop_self_links(edges)
        .groupBy(ordered_pair(*LINK_KEYS))
        .agg(F.max(is_a_to_b).alias("a_lists_b"), F.max(~is_a_to_b).alias("b_lists_a"))
    )


def is_two_way() -> Column:
    """Return whether both users of a canonical pair list each other."""
    return col("a_lists_b") & col("b_lists_a")


def sorted_ids(ids: Column | str) -> Column:
    """Aggregate a group's non-null ids into an ascending array. Intended for outputs that need the full list."""
    return sort_array(collect_list(ids))


def collect_friends(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str = "friends"
) -> DataFrame:
    """Group by ``keys`` and collect ``(friend_id, *fields)`` structs into an array sorted by ascending id.

    A row with a null ``friend_id`` adds no element, but its key stays in the result, possibly with an empty array.
    """
    friend_struct = when(col("friend_id").isNotNull(), struct("friend_id", *fields))
    return df.groupBy(*keys).agg(sort_array(collect_list(friend_struct)).alias(name))


def merge_lists(adjacency: DataFrame) -> DataFrame:
    """Return ``(user_id, friends, line_count)`` with one sorted, deduplicated list per user, excluding self-links."""
    # Each row contributes exactly one self-link, so its count is the user's row count. Duplicates are removed before
    # the lists are collected per user.
    entries = array_append(array_remove("friends", col("user_id")), col("user_id"))
    link_counts = (
        adjacency.select("user_id", explode(entries).alias("friend_id"))
        .groupBy(LINK_KEYS)
        .count()
    )
    is_self_link = col("friend_id") == col("user_id")
    return link_counts.groupBy("user_id").agg(
        sorted_ids(when(~is_self_link, col("friend_id"))).alias("friends"),
        F.sum(when(is_self_link, col("count"))).alias("line_count"),
    )
