"""Incremental counters over the change logs. Each batch computes and applies only the counter deltas."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, window

from kithgraph.functions.dates import floor_time, shift_timestamp
from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.rows import explode_variants, union_all
from kithgraph.maintenance.links import FriendListStore, links_before_and_after
from kithgraph.maintenance.profiles import with_null_update_order
from kithgraph.operators.adjacency import LINK_KEYS
from kithgraph.operators.profiles import latest_profiles
from kithgraph.plans.ranking import DEFAULT_K, last_by_key, top_k_per_group
from kithgraph.plans.scratch import materialize
from kithgraph.sources.logs import (
    EVENT_SCHEMA,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
    is_add,
    is_upsert,
    filter_valid_adds,
    filter_valid_events,
    filter_valid_updates,
)
from kithgraph.sources.stored import INITIAL_VERSION
from kithgraph.streaming.job import StreamJob, deduplicate_stream

HOUR = timedelta(hours=1)


def _counter_deltas(links: DataFrame) -> DataFrame:
    """Compute per-user counter deltas from the ``before`` and ``after`` flags of both links of each affected pair."""
    delta_expr = "int(after) - int(before)"
    pair_deltas = links.groupBy(ordered_pair(*LINK_KEYS)).agg(
        expr(f"sum(IF(user_id < friend_id, {delta_expr}, 0)) AS upward"),
        expr(f"sum(IF(user_id > friend_id, {delta_expr}, 0)) AS downward"),
        expr("int(count_if(after) = 2) - int(count_if(before) = 2) AS both_ways"),
    )
    per_user_cols = explode_variants(
        ["user_id", "lists", "listed"],
        ["user_a", "upward", "downward"],
        ["user_b", "downward", "upward"],
    )
    return (
        pair_deltas.select(per_user_cols, "both_ways")
        .groupBy("user_id")
        .agg(
            F.sum("lists").alias("friend_count"),
            F.sum("listed").alias("listed_by"),
            F.sum("both_ways").alias("two_way_count"),
        )
    )


class FriendCountStream(StreamJob):
    """Maintains each user's out-degree, in-degree and reciprocal link count, initialized from the export."""

    schema = EVENT_SCHEMA

    def __init__(self, spark: SparkSession, store_dir: str, adjacency: DataFrame):
        super().__init__(spark, store_dir)
        self.lists = FriendListStore(spark, f"{store_dir}/lists", found_by=["user_id"])
        counter_schema = "user_id bigint, friend_count bigint, listed_by bigint, two_way_count bigint"
        self.counters = self.table("counters", counter_schema, ["user_id"])
        self.lists.load(adjacency)
        initial_links = self.lists.current(INITIAL_VERSION).selectExpr(
            "*", "false AS before", "true AS after"
        )
        self.counters.commit(INITIAL_VERSION, _counter_deltas(initial_links))

    def apply(self, batch: DataFrame, version: int) -> None:
        self.lists.merge(version, batch)
        changes = self.lists.links.changes(version)
        existing_links = self.lists.links.read(
            version,
            only=changes.select(
                explode_variants(LINK_KEYS, LINK_KEYS, LINK_KEYS[::-1])
            ),
        ).filter("present")
        self.counters.commit_sums(
            version,
            materialize(
                _counter_deltas(links_before_and_after(existing_links, changes))
            ),
        )

    def result(self) -> DataFrame:
        return self.counters.read()


class HourlyActivityStream(StreamJob):
    """Counts adds, removes, distinct active users and late events per UTC hour of event time."""

    schema = EVENT_SCHEMA

    def __init__(
        self, spark: SparkSession, store_dir: str, late_after: timedelta = HOUR
    ):
        super().__init__(spark, store_dir, late_after=late_after)
        self.late_after = late_after
        self.active = self.table("active", "hour_start timestamp, user_id bigint")
        hourly_schema = "hour_start timestamp, add_count bigint, remove_count bigint, active_users bigint, late_count bigint"
        self.hours = self.table("hours", hourly_schema, ["hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_valid_events(stream), "event_id").withColumn(
            "hour_start", floor_time("event_time", HOUR)
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.active.commit_unseen(version, batch)
        newly_active_users = self.active.changes(version).select(
            "hour_start", col("user_id").alias("newcomer_id")
        )
        deltas = (
            union_all([batch, newly_active_users])
            .groupBy("hour_start")
            .agg(
                count_if(is_add()).alias("add_count"),
                count_if(~is_add()).alias("remove_count"),
                count("newcomer_id").alias("active_users"),
                count_if(
                    col("logged_at") > shift_timestamp("event_time", self.late_after)
                ).alias("late_count"),
            )
        )
        self.hours.commit_sums(version, deltas)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingUserStream(StreamJob):
    """Maintains the top ``k`` users per sliding window, ranked by the number of distinct users who added them."""

    schema = EVENT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        k: int = DEFAULT_K,
    ):
        super().__init__(spark, store_dir, length=length, slide=slide, k=k)
        self.length, self.slide, self.k = length, slide, k
        top_k_schema = (
            "window_start timestamp, place int, friend_id bigint, adder_count bigint"
        )
        self.leaders = self.table("leaders", top_k_schema, ["window_start", "place"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = window("event_time", self.length, self.slide)["start"].alias(
            "window_start"
        )
        distinct_adds = deduplicate_stream(
            filter_valid_adds(stream).select(window_start, *LINK_KEYS),
            "window_start",
            *LINK_KEYS,
        )
        return distinct_adds.groupBy("window_start", "friend_id").agg(
            count("*").alias("adder_count")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Counts only increase, so the new top k comes from the previous top k and the users updated in this batch.
        previous_top_k = self.leaders.read(
            version, only=batch.select("window_start")
        ).drop("place")
        candidates = batch.unionByName(previous_top_k).groupBy(
            "window_start", "friend_id"
        )
        counts = candidates.agg(F.max("adder_count").alias("adder_count"))
        self.leaders.commit(
            version,
            top_k_per_group(
                counts, "window_start", "adder_count", ["friend_id"], self.k
            ),
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class StateMoveStream(StreamJob):
    """Counts users by their state in the export and their current state; '' represents a missing state."""

    schema = UPDATE_SCHEMA
    _MOVE = ["from_state", "to_state"]

    def __init__(self, spark: SparkSession, store_dir: str, records: DataFrame):
        super().__init__(spark, store_dir)
        user_schema = "user_id bigint, from_state string, to_state string, changed_at timestamp, update_id bigint"
        self.users = self.table("users", user_schema, ["user_id"])
        self.moves = self.table(
            "moves", "from_state string, to_state string, user_count bigint", self._MOVE
        )
        initial_users = (
            latest_profiles(records, "state")
            .fillna("")
            .withColumns(dict.fromkeys(self._MOVE, col("state")))
        )
        self.users.commit(INITIAL_VERSION, with_null_update_order(initial_users))
        self.moves.commit(
            INITIAL_VERSION, self._tally(self.users.changes(INITIAL_VERSION), 1)
        )

    def _tally(self, users: DataFrame, sign: int) -> DataFrame:
        return users.groupBy(self._MOVE).agg((sign * count("*")).alias("user_count"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        to_state = when(is_upsert(), col("state")).alias("to_state")
        return filter_valid_updates(stream).select("user_id", to_state, *UPDATE_ORDER)

    def apply(self, batch: DataFrame, version: int) -> None:
        initial_states = self.users.read(
            INITIAL_VERSION + 1, only=batch.select("user_id")
        ).select("user_id", "from_state")
        latest_updates = (
            last_by_key(batch, ["user_id"], UPDATE_ORDER)
            .join(initial_states, "user_id", "left")
            .fillna("")
        )
        self.users.commit_newer(version, materialize(latest_updates), UPDATE_ORDER)
        updated_rows = self.users.changes(version)
        previous_rows = self.users.read(version, only=updated_rows.select("user_id"))
        self.moves.commit_sums(
            version,
            materialize(
                self._tally(updated_rows, 1).union(self._tally(previous_rows, -1))
            ),
        )

    def result(self) -> DataFrame:
        return self.moves.read()
