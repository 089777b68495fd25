"""DataFrame-in, DataFrame-out API for the four core analyses, with no intermediate report files.

``adjacency`` has columns ``(line_id, user_id, friends)`` and ``records`` has columns ``(line_id, user_id, name, street,
city, state, dob_raw)``, as returned by :func:`read_adjacency` and :func:`read_profiles`. ``legacy=True`` selects the
behaviour described in :mod:`kithgraph.operators.legacy`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from kithgraph.operators import ages, mutual
from kithgraph.operators.adjacency import to_edges, drop_self_links
from kithgraph.operators.legacy import (
    legacy_friend_details,
    legacy_mutual_counts,
    legacy_user_ages,
    legacy_youngest_friends,
    legacy_mutual_friends,
)
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import latest_profiles, user_ages
from kithgraph.plans.ranking import DEFAULT_K
from kithgraph.plans.scratch import materialize


def mutual_friends(adjacency: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Return ``(user_a, user_b, mutual_friends)`` for every directly connected pair."""
    return (
        legacy_mutual_friends(adjacency)
        if legacy
        else mutual.mutual_friends(Network.from_adjacency(adjacency))
    )


def top_mutual_pairs(
    adjacency: DataFrame, k: int = DEFAULT_K, *, legacy: bool = False
) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` for the top ``k`` connected pairs by mutual count, in rank order."""
    if legacy:
        return mutual.top_mutual_pairs(
            legacy_mutual_counts(legacy_mutual_friends(adjacency)), k
        )
    return mutual.top_mutual_pairs(
        mutual.count_mutual_friends(Network.from_adjacency(adjacency)), k
    )


def mutual_friend_details(
    adjacency: DataFrame, records: DataFrame, *, legacy: bool = False
) -> DataFrame:
    """Return ``(user_a, user_b, details)`` with the id, name and state of each connected pair's mutual friends."""
    profiles = latest_profiles(records, "name", "state")
    if legacy:
        return legacy_friend_details(adjacency, profiles)
    return mutual.mutual_friend_details(Network.from_adjacency(adjacency), profiles)


def youngest_friends(
    adjacency: DataFrame,
    records: DataFrame,
    as_of: date | None = None,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Return ``(user_id, address, min_friend_age)`` for each user with a friend, as of ``as_of`` (default: today)."""
    as_of = as_of or date.today()
    if legacy:
        return legacy_youngest_friends(
            adjacency, materialize(legacy_user_ages(records, as_of))
        )
    return ages.youngest_friends(
        drop_self_links(to_edges(adjacency)), materialize(user_ages(records, as_of))
    )


def top_min_friend_age(
    adjacency: DataFrame,
    records: DataFrame,
    as_of: date | None = None,
    k: int = DEFAULT_K,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Return the ``k`` rows of :func:`youngest_friends` with the highest ``min_friend_age``, in rank order."""
    return ages.top_min_friend_age(
        youngest_friends(adjacency, records, as_of, legacy=legacy), k
    )
