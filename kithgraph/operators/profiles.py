"""Profile deduplication, birth date parsing, age calculation, and joins with friend lists.

``records`` are parsed profile lines and may have several rows per user. ``profiles`` and ``ages`` have one per user.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, lit, max_by, when, xxhash64

from kithgraph.functions.dates import age_on, parse_birth_date
from kithgraph.functions.rows import union_all
from kithgraph.functions.text import address, state_or_null
from kithgraph.operators.adjacency import (
    LINK_KEYS,
    collect_friends,
    merge_lists,
    users_with_friends,
)
from kithgraph.operators.network import join_friend_attributes
from kithgraph.plans.ranking import last_by_key
from kithgraph.plans.skew import HotKeys
from kithgraph.plans.timeline import Timeline


def latest_profiles(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per user, even if its birth date is invalid.

    Pass ``columns`` to prune all other columns before the shuffle.
    """
    if not columns:
        return last_by_key(records, ["user_id"], ["line_id"])
    return latest_profiles(records.select("user_id", "line_id", *columns)).drop(
        "line_id"
    )


def profile_attributes(profiles: DataFrame) -> DataFrame:
    """``(user_id, name, state, address)``: what the reports show of a profile."""
    return profiles.select("user_id", "name", "state", address().alias("address"))


def with_birth_dates(records: DataFrame) -> DataFrame:
    """Add a ``dob`` column parsed from ``dob_raw``, with null for invalid birth dates."""
    return records.withColumn("dob", parse_birth_date(col("dob_raw")))


def parse_birth_dates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(valid, rejected)`` by birth date. Only valid records get a ``dob`` column."""
    parsed = with_birth_dates(records)
    return parsed.filter(col("dob").isNotNull()), parsed.filter(
        col("dob").isNull()
    ).drop("dob")


def dated_profiles(records: DataFrame, as_of: date, *columns: str) -> DataFrame:
    """Return each user's latest record with a valid birth date, adding ``dob``, ``age`` and ``address``.

    Later records with an invalid date are ignored. ``columns`` works as in :func:`latest_profiles`.
    """
    valid_df, _ = parse_birth_dates(records)
    return latest_profiles(
        valid_df.withColumns({"age": age_on(col("dob"), as_of), "address": address()}),
        *columns,
    )


def user_ages(records: DataFrame, as_of: date) -> DataFrame:
    """Return ``(user_id, address, age)`` for users with a valid birth date. Ages are whole years on ``as_of``."""
    return dated_profiles(records, as_of, "address", "age")


def user_states(records: DataFrame) -> DataFrame:
    """Return ``(user_id, state)`` for users whose latest record has a state."""
    return latest_profiles(records, "state").filter(state_or_null().isNotNull())


def demographics(records: DataFrame, as_of: date) -> DataFrame:
    """Return ``(user_id, state, city, age)`` for each user in a single pass.

    The location comes from the latest record, and the age from the latest record with a valid birth date.
    ``state`` and ``age`` are null where unknown.
    """
    with_age = with_birth_dates(records).select(
        "user_id",
        "line_id",
        state_or_null().alias("state"),
        "city",
        age_on(col("dob"), as_of).alias("age"),
    )
    return with_age.groupBy("user_id").agg(
        max_by("state", "line_id").alias("state"),
        max_by("city", "line_id").alias("city"),
        max_by("age", when(col("age").isNotNull(), col("line_id"))).alias("age"),
    )


def friend_details(
    edges: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``(user_id, friend_id, name, state)`` for every edge whose friend has a profile."""
    hot_keys = HotKeys.find(edges, "friend_id") if hot_keys is None else hot_keys
    enriched = join_friend_attributes(
        edges, profiles.select("user_id", "name", "state"), hot_keys, "inner"
    )
    return enriched.select(*LINK_KEYS, "name", "state")


def collect_friend_details(
    friends: DataFrame, keys: Sequence[str], profiles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Collect ``(friend_id, name, state)`` into a ``details`` array per key, skipping friends without a profile.

    A row with a null ``friend_id`` keeps its key in the result but adds nothing to the array.
    """
    # Null join keys would skew the join, so replace them with a hashed placeholder id and ignore any match.
    probes = friends.select(
        *keys,
        col("friend_id").isNotNull().alias("is_friend"),
        coalesce("friend_id", xxhash64(*keys)).alias("friend_id"),
    )
    lookup = profiles.select("user_id", "name", "state", lit(True).alias("has_profile"))
    matched_id = when(col("is_friend") & col("has_profile"), col("friend_id"))
    enriched = join_friend_attributes(probes, lookup, hot_keys).withColumn(
        "friend_id", matched_id
    )
    return collect_friends(enriched, keys, ["name", "state"], "details")


def friend_pages(
    links: DataFrame, profiles: DataFrame, page_size: int = 100
) -> DataFrame:
    """Paginate each user's friends by ascending id as ``(user_id, page, details)``, keeping row size bounded."""
    hot_keys = HotKeys.find_among(links, *LINK_KEYS)
    numbered = Timeline(["user_id"], ["friend_id"], hot_keys).running_sum(
        links, lit(1), "position"
    )
    paged = numbered.withColumn("page", ceil(col("position") / page_size))
    return collect_friend_details(paged, ["user_id", "page"], profiles, hot_keys)


def join_user_profiles(adjacency: DataFrame, ages: DataFrame) -> DataFrame:
    """Full outer join non-empty friend lists with ages, returning ``(user_id, friends, address, age)``."""
    friend_lists = users_with_friends(merge_lists(adjacency)).select(
        "user_id", "friends"
    )
    return friend_lists.join(
        ages.select("user_id", "address", "age"), "user_id", "full"
    )


def tagged_union(adjacency: DataFrame, records: DataFrame, as_of: date) -> DataFrame:
    """Union the valid rows of both inputs, unmerged, as ``(source, line_id, user_id, friends, address, age)``."""
    valid_df, _ = parse_birth_dates(records)
    lists_df = users_with_friends(adjacency).select(
        lit("friends").alias("source"), "line_id", "user_id", "friends"
    )
    profiles_df = valid_df.select(
        lit("profiles").alias("source"),
        "line_id",
        "user_id",
        address().alias("address"),
        age_on(col("dob"), as_of).alias("age"),
    )
    return union_all([lists_df, profiles_df])
