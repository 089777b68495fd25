"""Legacy mode: reproduce reports generated before input cleaning, so old and new results can be reconciled.

Lists are not merged or deduplicated and self-links are kept, so duplicates show up as mutual friends. An empty list
counts as one, friends with no state are excluded from the details, the birth month is ignored, and a user with no
friend of known age ranks first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    size,
    sort_array,
)

from kithgraph.functions.arrays import columns
from kithgraph.functions.dates import legacy_age_on
from kithgraph.functions.ids import empty_id_array, ordered_pair
from kithgraph.functions.rows import union_all
from kithgraph.functions.text import address, state_or_null
from kithgraph.operators.adjacency import (
    LINK_KEYS,
    PAIR_KEYS,
    sorted_ids,
    to_edges,
    users_with_friends,
)
from kithgraph.operators.ages import youngest_friends
from kithgraph.operators.list_copies import RawFriendLists
from kithgraph.operators.list_details import enrich_lists
from kithgraph.operators.lists import FriendLists, overlap, pair_friend_lists
from kithgraph.operators.mutual import mutual_counts
from kithgraph.operators.profiles import latest_profiles
from kithgraph.plans.ranking import last_by_key
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.tasks import task_count
from kithgraph.settings import BROADCAST_BYTES

# Sentinel that legacy reports use for the youngest friend's age when no friend has a known age (max 32-bit integer).
UNKNOWN_AGE = 2147483647

# Approximate memory cost of one row in a Spark sort, measured in edges.
_SORTED_ROW_WEIGHT = 3
# Estimated broadcast size of one popular user's id.
_BROADCAST_ID_BYTES = 64


def _distinct_lists(adjacency: DataFrame) -> DataFrame:
    """Return each user's distinct lists with a ``line_count``, run-length encoded as ``runs`` of ``(friend_id, times)``.

    The high bits of ``list_id`` increase with the list's length, so a much longer list has a greater id.
    """
    grouped = users_with_friends(adjacency).groupBy(
        "user_id", sort_array("friends").alias("friends")
    )
    run_ends = expr(
        "filter(sequence(1, size(friends)), at -> NOT friends[at - 1] <=> get(friends, at))"
    )
    run_expr = "struct(friends[stop - 1] AS friend_id, stop - coalesce(get(ends, at - 1), 0) AS times)"
    with_run_ends = grouped.agg(count("*").alias("line_count")).withColumn(
        "ends", run_ends
    )
    return with_run_ends.selectExpr(
        "shiftleft(ceil(4 * log2(size(ends))), 56) + monotonically_increasing_id() AS list_id",
        "user_id",
        "line_count",
        "size(ends) < size(friends) AS has_repeats",
        f"transform(ends, (stop, at) -> {run_expr}) AS runs",
    )


def _repeat_value(value_col: str, times: Column) -> Column:
    return array_repeat(value_col, times.cast("int"))


def legacy_mutual_friends(adjacency: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, mutual_friends)`` from uncleaned lists, with ``user_a <= user_b``.

    Each list entry contributes one copy of that list to the (owner, entry) pair. An id that occurs ``c`` times
    across a pair's copies is reported ``c - 1`` times. The copies are never shuffled: they are built inside tasks
    for regular users, and not built at all for pairs involving a popular (high-degree) user.
    """
    lists = RawFriendLists(adjacency)
    if lists.popular.count * _BROADCAST_ID_BYTES > BROADCAST_BYTES.get(
        adjacency.sparkSession
    ):
        return _find_duplicates_by_source(lists.rows)
    (popular,) = columns(lists.popular.rows.toArrow(), "user_id")
    return lists.repeats_without(popular).union(
        _find_duplicates_by_source(lists.touching(popular), lists.popular.rows)
    )


def _filter_pairs_by_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    for key in PAIR_KEYS:
        pairs = pairs.join(
            broadcast(users.selectExpr(f"user_id AS {key}", f"true AS has_{key}")),
            key,
            "left",
        )
    return pairs.filter("has_user_a OR has_user_b").drop("has_user_a", "has_user_b")


def _find_duplicates_by_source(
    adjacency: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`legacy_mutual_friends` for lists of any length.

    If ``users`` is given, it must be small enough to broadcast, and only pairs involving those users are returned.
    Each source of duplicates is computed separately, so the cost scales with the output rather than the longest list.
    """
    distinct_lists = Snapshot(_distinct_lists(adjacency), entries=F.sum(size("runs")))
    entries = distinct_lists.rows.select("*", inline("runs")).dropna(subset="friend_id")
    lists = FriendLists(entries.select(col("list_id").alias("user_id"), "friend_id"))
    copy_count = (col("line_count") * col("times")).alias("copies")
    pair_copies = entries.select(
        *ordered_pair(*LINK_KEYS), "list_id", "has_repeats", copy_count
    )
    if users is not None:
        pair_copies = _filter_pairs_by_users(pair_copies, users)

    duplicate_entries = entries.filter("has_repeats AND times > 1").select(
        "list_id", "friend_id", "times"
    )
    intra_list_dups = lists.hubs.join(
        pair_copies.filter("has_repeats"), duplicate_entries, "list_id"
    ).select(
        *PAIR_KEYS,
        _repeat_value("friend_id", col("copies") * (col("times") - 1)).alias("surplus"),
    )
    multi_copy = lists.attach(
        pair_copies.filter("copies > 1"), "list_id", "friends", lists.hubs
    )
    copy_dups = multi_copy.select(
        *PAIR_KEYS,
        flatten(_repeat_value("friends", col("copies") - 1)).alias("surplus"),
    )
    overlaps, shorter_list_dups = _find_list_overlaps(
        pair_copies, distinct_lists.metrics["entries"] or 0, lists
    )
    partials = union_all(
        [intra_list_dups, copy_dups, overlaps.filter("NOT is_all"), shorter_list_dups]
    )
    merged_ids = concat(
        flatten(collect_list("surplus")),
        array_distinct(flatten(collect_list("shared"))),
    )
    complete_pairs = overlaps.filter("is_all").select(*PAIR_KEYS, sort_array("shared"))
    return (
        partials.groupBy(PAIR_KEYS)
        .agg(sort_array(merged_ids).alias("mutual_friends"))
        .union(complete_pairs)
    )


def _find_list_overlaps(
    pair_copies: DataFrame, row_count: int, lists: FriendLists
) -> tuple[DataFrame, DataFrame]:
    """Find the ids that appear in more than one of a pair's distinct lists, with at least one row per pair.

    The pair's longest list is only probed: ``shared`` holds the ids it has in common with any other list, counted
    once. For most pairs that single row is the complete result, flagged by ``is_all``. ``surplus`` holds the extra
    occurrences among the remaining lists; a pair rarely has more than one of those.
    """
    # A pair's lists come from different tasks, so they are aggregated only after the shuffle. All but two of them add an
    # id to the pair's output row, so their number is bounded by the size of that row.
    projected = pair_copies.selectExpr(
        *PAIR_KEYS, "list_id", "has_repeats OR copies > 1 AS has_surplus"
    )
    by_pair = projected.repartition(
        task_count(pair_copies.sparkSession, _SORTED_ROW_WEIGHT * row_count), *PAIR_KEYS
    ).groupBy(PAIR_KEYS)
    pairs = materialize(
        by_pair.agg(
            sorted_ids("list_id").alias("ids"),
            bool_or("has_surplus").alias("has_surplus"),
        ).selectExpr(
            *PAIR_KEYS,
            "size(ids) AS list_count",
            "slice(ids, 1, size(ids) - 1) AS shorter",
            "element_at(ids, -1) AS longest",
            "size(ids) <= 2 AND NOT has_surplus AS is_clean",
        )
    )
    probe_cols = *PAIR_KEYS, explode("shorter").alias("list_id"), "longest", "is_clean"
    probes = pairs.select(*probe_cols)
    multi_list_probes = pairs.filter("list_count > 2").select(*probe_cols)
    joined = pair_friend_lists(
        probes.toDF("pair_a", "pair_b", *PAIR_KEYS, "is_clean"), lists
    )
    overlaps = joined.select(
        "pair_a", "pair_b", overlap(), expr("whole AND is_clean")
    ).toDF(*PAIR_KEYS, "shared", "is_all")

    shorter_list_dups = (
        to_edges(lists.attach(multi_list_probes, "list_id", "friends", lists.hubs))
        .groupBy(*PAIR_KEYS, "friend_id")
        .count()
        .filter("count > 1")
        .select(
            *PAIR_KEYS, _repeat_value("friend_id", col("count") - 1).alias("surplus")
        )
    )
    return (
        overlaps.union(
            pairs.filter("list_count = 1").select(
                *PAIR_KEYS, empty_id_array(), "is_clean"
            )
        ),
        shorter_list_dups,
    )


def legacy_mutual_counts(mutual: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)``, counting an empty list as 1."""
    return mutual_counts(mutual).withColumn(
        "mutual_count", greatest("mutual_count", lit(1))
    )


def legacy_friend_details(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, details)`` for the ids from :func:`legacy_mutual_friends` whose profile has a state."""
    return enrich_lists(
        legacy_mutual_friends(adjacency),
        "mutual_friends",
        profiles.filter(state_or_null().isNotNull()),
    )


def legacy_user_ages(records: DataFrame, as_of: date) -> DataFrame:
    """Return ``(user_id, address, age)`` from each user's latest record with a birth date valid in legacy mode."""
    with_age = records.withColumns(
        {"age": legacy_age_on(col("dob_raw"), as_of), "address": address()}
    )
    return latest_profiles(with_age.filter(col("age").isNotNull()), "address", "age")


def legacy_youngest_friends(adjacency: DataFrame, ages: DataFrame) -> DataFrame:
    """Return ``(user_id, address, min_friend_age)`` using only each user's last non-empty list, including self-links."""
    last_lists = materialize(
        last_by_key(users_with_friends(adjacency), ["user_id"], ["line_id"]).drop(
            "line_id"
        )
    )
    return youngest_friends(to_edges(last_lists), ages).fillna(
        {"min_friend_age": UNKNOWN_AGE}
    )
