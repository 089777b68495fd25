"""The cleaned friend graph and the derived views that the jobs use."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kithgraph.functions.rows import explode_variants
from kithgraph.operators.adjacency import (
    LINK_KEYS,
    PAIR_KEYS,
    canonical_pairs,
    is_two_way,
    to_edges,
)
from kithgraph.operators.lists import FriendLists
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.skew import HotKeys


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two ``(user_id, friend_id)`` rows, one per direction, keeping its other columns."""
    other_cols = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.select(
        explode_variants(LINK_KEYS, PAIR_KEYS, PAIR_KEYS[::-1]), *other_cols
    )


def pair_sides(pairs: DataFrame) -> DataFrame:
    """Expand each canonical pair into one ``(user_id, friend_id, lists, listed)`` row for each of its two users."""
    return pairs.select(
        explode_variants(
            [*LINK_KEYS, "lists", "listed"],
            ["user_a", "user_b", "a_lists_b", "b_lists_a"],
            ["user_b", "user_a", "b_lists_a", "a_lists_b"],
        )
    )


class Network:
    """A friend graph whose tables are computed lazily and then reused across operators.

    ``edges`` has ``(user_id, friend_id)`` and may contain duplicates and self-links. ``owners`` has a ``user_id``
    column with additional users, who may have no edges.
    """

    def __init__(self, edges: DataFrame, owners: DataFrame | None = None):
        self.spark = edges.sparkSession
        self._edges = edges
        self._owners = owners

    @classmethod
    def from_adjacency(cls, adjacency: DataFrame) -> Network:
        return cls(to_edges(adjacency), adjacency)

    @cached_property
    def _pairs(self) -> Snapshot:
        return Snapshot(canonical_pairs(self._edges))

    @cached_property
    def _degrees(self) -> Snapshot:
        endpoints = self.neighbours.select("user_id", lit(1).alias("degree"))
        if self._owners is not None:
            endpoints = endpoints.union(self._owners.select("user_id", lit(0)))
        return Snapshot(
            endpoints.groupBy("user_id").agg(F.sum("degree").alias("degree"))
        )

    @property
    def pairs(self) -> DataFrame:
        """``(user_a, user_b, a_lists_b, b_lists_a)`` for users linked in at least one direction."""
        return self._pairs.rows

    @property
    def pair_count(self) -> int:
        return self._pairs.count

    @property
    def two_way_pairs(self) -> DataFrame:
        return self.pairs.filter(is_two_way()).select(PAIR_KEYS)

    @property
    def one_way_pairs(self) -> DataFrame:
        return self.pairs.filter(~is_two_way()).select(PAIR_KEYS)

    @property
    def sides(self) -> DataFrame:
        """The result of :func:`pair_sides` for all pairs."""
        return pair_sides(self.pairs)

    @property
    def links(self) -> DataFrame:
        """Directed ``(user_id, friend_id)`` edges from each user to every other user they list."""
        return self.sides.filter("lists").select(LINK_KEYS)

    @property
    def neighbours(self) -> DataFrame:
        """``(user_id, friend_id)`` for every pair in both directions, treating the graph as undirected."""
        return to_bidirectional_edges(self.pairs.select(PAIR_KEYS))

    @property
    def closed_neighbours(self) -> DataFrame:
        """:attr:`neighbours` plus a self-link for every user."""
        return self.neighbours.union(self.degrees.select("user_id", "user_id"))

    @property
    def degrees(self) -> DataFrame:
        """``(user_id, degree)`` for every user; the degree counts neighbours and can be 0."""
        return self._degrees.rows

    @property
    def user_count(self) -> int:
        return self._degrees.count

    @cached_property
    def hubs(self) -> HotKeys:
        """High-degree users whose ids must be salted to avoid skew in joins on a user id."""
        return HotKeys.find_among(self.pairs, *PAIR_KEYS, at_most=self.pair_count)

    @cached_property
    def friend_lists(self) -> FriendLists:
        return FriendLists(self.links)

    @cached_property
    def neighbour_lists(self) -> FriendLists:
        return FriendLists(self.neighbours)

    def among(self, users: DataFrame) -> Network:
        """Return the subgraph of links between the given ``user_id`` rows. It is materialized, so ``users`` is not reread."""
        user_ids = users.select("user_id")
        outgoing_links = self.hubs.join(self.links, user_ids, "user_id", "semi")
        return Network(
            materialize(
                join_friend_attributes(outgoing_links, user_ids, self.hubs, "semi")
            )
        )


def join_pair_attributes(
    pairs: DataFrame, user_attrs: DataFrame, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Join the columns of ``user_attrs`` for both users of each pair, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        col_names = [
            f"user_{side}" if name == "user_id" else f"{name}_{side}"
            for name in user_attrs.columns
        ]
        pairs = hot_keys.join(pairs, user_attrs.toDF(*col_names), f"user_{side}", how)
    return pairs


def join_friend_attributes(
    df: DataFrame, user_attrs: DataFrame, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Join the columns of ``user_attrs`` to each row on ``friend_id``."""
    return hot_keys.join(
        df, user_attrs.withColumnRenamed("user_id", "friend_id"), "friend_id", how
    )
