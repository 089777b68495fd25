"""Link and address history rebuilt from the export and the change logs: validity periods and point-in-time queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    last,
    lit,
    max_by,
    struct,
    when,
)

from kithgraph.functions.dates import utc_day
from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.rows import explode_variants, union_all
from kithgraph.maintenance.links import link_changes
from kithgraph.operators.adjacency import LINK_KEYS, PAIR_KEYS, canonical_pairs
from kithgraph.operators.lists import FriendLists, explode_shared, pair_friend_lists
from kithgraph.operators.profiles import latest_profiles
from kithgraph.plans.ranking import last_by_key
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, join_both_skewed
from kithgraph.plans.timeline import Timeline
from kithgraph.sources.logs import (
    EVENT_ORDER,
    is_upsert,
    filter_valid_adds,
    filter_valid_updates,
)

_ADDRESS_COLUMNS = ["street", "city", "state"]


def _link_timeline(events: DataFrame) -> Timeline:
    return Timeline(
        LINK_KEYS, EVENT_ORDER, HotKeys.find(link_changes(events), LINK_KEYS)
    )


def _link_state_changes(
    edges: DataFrame, events: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the exported links, whose null timestamps sort first, and the events that change a link's state."""
    states = union_all(
        [edges.select(*LINK_KEYS, lit(True).alias("present")), link_changes(events)]
    ).distinct()
    states = timeline.previous(states, col("present"), "was_present")
    return states.filter(col("present") != coalesce("was_present", lit(False))).drop(
        "was_present"
    )


def link_history(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, period_no, started_at, ended_at)`` for each period in which a link existed.

    ``started_at`` is null for a link from the export, and ``ended_at`` is null while the link still exists.
    """
    timeline = _link_timeline(events)
    present = col("present")
    numbered = timeline.running_sum(
        _link_state_changes(edges, events, timeline), present.cast("int"), "period_no"
    )
    periods = numbered.groupBy(*LINK_KEYS, "period_no").agg(
        F.max(when(present, col("event_time"))).alias("started_at"),
        F.max(when(~present, col("event_time"))).alias("ended_at"),
    )
    return periods.withColumn("period_no", col("period_no").cast("int"))


def links_at(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the ``(user_id, friend_id)`` links of a :func:`link_history` after all events up to ``as_of``."""
    has_started = col("started_at").isNull() | (col("started_at") <= as_of)
    return history.filter(
        has_started & (col("ended_at").isNull() | (col("ended_at") > as_of))
    ).select(LINK_KEYS)


def address_history(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return SCD Type 2 address history as ``(user_id, period_no, street, city, state, valid_from, valid_to)``.

    A period ends on an address change or a delete. Among updates with the same timestamp, only the last applies.
    ``valid_from`` is null for the exported address, and ``valid_to`` is null for the current one.
    """
    valid_updates = filter_valid_updates(updates)
    address = struct(*_ADDRESS_COLUMNS)
    address_log = valid_updates.select(
        "user_id", "changed_at", "update_id", when(is_upsert(), address).alias("home")
    )
    addresses = union_all(
        [
            latest_profiles(records, *_ADDRESS_COLUMNS).select(
                "user_id", address.alias("home")
            ),
            last_by_key(address_log, ["user_id", "changed_at"], ["update_id"]).drop(
                "update_id"
            ),
        ]
    )
    timeline = Timeline(
        ["user_id"], ["changed_at"], HotKeys.find(valid_updates, "user_id")
    )
    opens_period = col("home").isNotNull()
    closes_period = col("before.home").isNotNull()
    changes = timeline.previous(addresses, struct("home"), "before").filter(
        ~col("home").eqNullSafe(col("before.home"))
    )
    period_count = col("opened")
    boundaries = timeline.running_sum(
        changes, opens_period.cast("int"), "opened"
    ).select(
        "user_id",
        explode_variants(
            ["period_no", "home", "valid_from", "valid_to"],
            [when(opens_period, period_count), "home", "changed_at", lit(None)],
            [
                when(closes_period, period_count - opens_period.cast("int")),
                lit(None),
                lit(None),
                "changed_at",
            ],
        ),
    )
    periods = (
        boundaries.filter(col("period_no").isNotNull())
        .groupBy("user_id", "period_no")
        .agg(*(F.max(name).alias(name) for name in ("home", "valid_from", "valid_to")))
    )
    return periods.select(
        "user_id", col("period_no").cast("int"), "home.*", "valid_from", "valid_to"
    )


def _threshold_crossing(value: Column, delta: Column, threshold: int) -> Column:
    """Return +1 if ``delta`` raised ``value`` to at least ``threshold``, -1 if it lowered it back below, else 0."""
    return (value >= threshold).cast("int") - (value - delta >= threshold).cast("int")


def daily_network_growth(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Count links, pairs, two-way pairs and users with friends at the end of each UTC day that has an event.

    Events are pre-aggregated to one row per pair and day, so window partitions are bounded by the number of days.
    The export is treated as an extra day with a null date, which sorts first.
    """
    is_a_to_b = col("user_id") < col("friend_id")
    sort_key = struct(*EVENT_ORDER)
    daily_states = (
        link_changes(events)
        .groupBy(*ordered_pair(*LINK_KEYS), utc_day("event_time").alias("event_day"))
        .agg(
            max_by("present", when(is_a_to_b, sort_key)).alias("a_lists_b"),
            max_by("present", when(~is_a_to_b, sort_key)).alias("b_lists_a"),
        )
    )

    def last_state(flag_column: str, lag: int) -> Column:
        window = (
            Window.partitionBy(PAIR_KEYS)
            .orderBy("event_day")
            .rowsBetween(Window.unboundedPreceding, -lag)
        )
        return (
            last(flag_column, ignorenulls=True)
            .over(window)
            .eqNullSafe(True)
            .cast("int")
        )

    daily = materialize(
        union_all([canonical_pairs(edges), daily_states]).select(
            *PAIR_KEYS,
            "event_day",
            (last_state("a_lists_b", 0) - last_state("a_lists_b", 1)).alias("change_a"),
            (last_state("b_lists_a", 0) - last_state("b_lists_a", 1)).alias("change_b"),
            (last_state("a_lists_b", 0) + last_state("b_lists_a", 0)).alias("links"),
        )
    )
    link_delta = col("change_a") + col("change_b")
    pair_changes = daily.select(
        "event_day",
        link_delta.alias("link_count"),
        _threshold_crossing(col("links"), link_delta, 1).alias("pair_count"),
        _threshold_crossing(col("links"), link_delta, 2).alias("two_way_pairs"),
    )
    friend_count = F.sum("change").over(
        Window.partitionBy("user_id").orderBy("event_day")
    )
    user_changes = (
        daily.select(
            "event_day",
            explode_variants(
                ["user_id", "change"], ["user_a", "change_a"], ["user_b", "change_b"]
            ),
        )
        .groupBy("user_id", "event_day")
        .agg(F.sum("change").alias("change"))
        .select(
            "event_day",
            _threshold_crossing(friend_count, col("change"), 1).alias(
                "users_with_friends"
            ),
        )
    )
    changes = union_all([pair_changes, user_changes])
    totals = [
        F.sum(F.sum(name)).over(Window.orderBy("event_day")).alias(name)
        for name in changes.columns[1:]
    ]
    return (
        changes.groupBy("event_day").agg(*totals).filter(col("event_day").isNotNull())
    )


def _shared_friend_changes(pairs: DataFrame, link_deltas: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, event_time, shared)``: +1 when a pair gains a shared friend, -1 when it loses one."""
    all_time_friends = FriendLists(
        materialize(link_deltas.select(LINK_KEYS).distinct())
    )
    candidates = explode_shared(
        pair_friend_lists(
            pairs, all_time_friends, HotKeys.find_among(pairs, *PAIR_KEYS)
        )
    )
    links = materialize(candidates).withColumn("user_id", explode(array(*PAIR_KEYS)))
    deltas = materialize(
        join_both_skewed(
            links, link_deltas.select(*LINK_KEYS, "event_time", "step"), LINK_KEYS
        )
    )

    # One running sum covers both users' links to a candidate: the friend is shared while the sum is 2.
    partition_keys = [*PAIR_KEYS, "friend_id"]
    timeline = Timeline(
        partition_keys, ["event_time", "user_id"], HotKeys.find(deltas, partition_keys)
    )
    link_counts = timeline.running_sum(deltas, col("step"), "level")
    shared_delta = _threshold_crossing(col("level"), col("step"), 2)
    return link_counts.select(
        *PAIR_KEYS, "event_time", shared_delta.alias("shared")
    ).filter("shared != 0")


def shared_friends_at_add(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(event_id, user_id, friend_id, shared_count, returns_link)`` as of just before each add event.

    Only friends that both users have listed at some point are tracked. Their changes and the pair's add events are
    processed in a single ordered pass, so the work does not multiply when a pair has many adds.
    """
    delta = when(col("present"), 1).otherwise(-1)
    link_deltas = materialize(
        _link_state_changes(edges, events, _link_timeline(events))
        .groupBy(*LINK_KEYS, "event_time")
        .agg(F.sum(delta).alias("step"))
        .filter("step != 0")
    )
    adds = materialize(
        filter_valid_adds(events).distinct().select("*", *ordered_pair(*LINK_KEYS))
    )
    pairs = materialize(adds.select(PAIR_KEYS).distinct())

    is_a_to_b = col("user_id") < col("friend_id")
    direct_deltas = link_deltas.select(
        *ordered_pair(*LINK_KEYS),
        "event_time",
        when(is_a_to_b, col("step")).alias("a_to_b"),
        when(~is_a_to_b, col("step")).alias("b_to_a"),
    )
    counters = ["shared", "a_to_b", "b_to_a"]
    pair_events = materialize(
        union_all(
            [adds, direct_deltas, _shared_friend_changes(pairs, link_deltas)]
        ).fillna(0, counters)
    )
    # Only adds have an event id here. They sort before changes with the same timestamp, which they must not count.
    timeline = Timeline(
        PAIR_KEYS,
        ["event_time", asc_nulls_last("event_id")],
        HotKeys.find(pair_events, PAIR_KEYS),
    )
    for name in counters:
        pair_events = timeline.running_sum(pair_events, col(name), f"{name}_then")
    has_reverse_link = (
        when(is_a_to_b, col("b_to_a_then")).otherwise(col("a_to_b_then")) == 1
    )
    return pair_events.filter(col("event_id").isNotNull()).select(
        "event_id",
        *LINK_KEYS,
        col("shared_then").alias("shared_count"),
        has_reverse_link.alias("returns_link"),
    )
