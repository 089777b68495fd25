"""Sessionization and reciprocation of add events. A late event recomputes only the results it can affect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from kithgraph.functions.dates import floor_time, shift_timestamp
from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.rows import explode_variants
from kithgraph.operators.adjacency import LINK_KEYS, PAIR_KEYS
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, salted_join
from kithgraph.plans.timeline import Timeline
from kithgraph.sources.logs import EVENT_SCHEMA, filter_valid_adds
from kithgraph.sources.stored import DELETED
from kithgraph.streaming.job import StreamJob, deduplicate_stream

SESSION_GAP = timedelta(minutes=30)
REPLY_WINDOW = timedelta(hours=24)

_ADD_SCHEMA = "event_id bigint, user_id bigint, friend_id bigint, event_time timestamp"
_DAY = timedelta(days=1)


def _truncate_to_day(timestamp: Column | str) -> Column:
    return floor_time(timestamp, _DAY)


def _explode_days(first: Column, last: Column) -> Column:
    """Explode into one ``day`` row per UTC day from ``first`` to ``last``, inclusive."""
    day_starts = sequence(
        unix_seconds(_truncate_to_day(first)),
        unix_seconds(_truncate_to_day(last)),
        lit(int(_DAY.total_seconds())),
    )
    return explode(transform(day_starts, lambda start: timestamp_seconds(start))).alias(
        "day"
    )


def add_sessions(adds: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize deduplicated adds into ``(user_id, first_at, last_at, add_count, target_count)``.

    Consecutive adds at most ``gap`` apart share a session, so all adds in one ``gap``-long time slot do too. The window
    therefore runs over a user's slots, which are bounded by the time range however many adds a spam account makes.
    """
    slot_keys = ["user_id", "slot"]
    slotted_adds = adds.withColumn("slot", floor_time("event_time", gap))
    slot_bounds = slotted_adds.groupBy(slot_keys).agg(
        F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = col("earliest") <= shift_timestamp(
        lag("latest").over(user_window), gap
    )
    marked_slots = slot_bounds.withColumn(
        "opened_at", when(continues_session, None).otherwise(col("earliest"))
    )
    session_starts = marked_slots.select(
        *slot_keys, F.max("opened_at").over(user_window).alias("first_at")
    )
    return (
        salted_join(slotted_adds, session_starts, slot_keys)
        .groupBy("user_id", "first_at")
        .agg(
            F.max("event_time").alias("last_at"),
            count("*").alias("add_count"),
            count_distinct("friend_id").alias("target_count"),
        )
    )


def returned_adds(adds: DataFrame, within: timedelta = REPLY_WINDOW) -> DataFrame:
    """Add ``reply_event_id`` and ``replied_at`` to deduplicated adds: the first reverse add at most ``within`` later.

    Each add is emitted as a request on its own link and as a candidate reply on the reverse link. In descending time
    order, the nearest preceding candidate is the first reply. This avoids a join explosion when two users add each
    other repeatedly.
    """
    partition_keys = ["asker_id", "asked_id"]
    exploded_adds = adds.select(
        "*",
        explode_variants(
            [*partition_keys, "is_question"],
            [*LINK_KEYS, lit(True)],
            [*LINK_KEYS[::-1], lit(False)],
        ),
    )
    reverse_timeline = Timeline(
        partition_keys,
        [desc("event_time"), "is_question", desc("event_id")],
        HotKeys.find(exploded_adds, partition_keys),
    )
    candidate_reply = when(~col("is_question"), struct("event_id", "event_time"))
    requests = reverse_timeline.previous(
        exploded_adds, candidate_reply, "reply"
    ).filter("is_question")
    reply = when(
        col("reply.event_time") <= shift_timestamp("event_time", within), col("reply")
    )
    return requests.select(
        *adds.columns,
        reply["event_id"].alias("reply_event_id"),
        reply["event_time"].alias("replied_at"),
    )


class _AddStream(StreamJob):
    """Base class for jobs that process valid, deduplicated adds and store them for later batches.

    Adds are bucketed by both day and ``parties``, so a batch scans neither a whole busy day nor a full history.
    """

    schema = EVENT_SCHEMA
    # Id columns of the lookup key. The ids are sorted before hashing, so either link direction gives the same key.
    parties: Sequence[str]

    def __init__(self, spark: SparkSession, store_dir: str, **parameters: object):
        # Pin the bucketing layout as a parameter so that the job rejects a store that was bucketed differently.
        super().__init__(
            spark,
            store_dir,
            adds_found_by=" ".join(["day", *self.parties]),
            **parameters,
        )
        self.adds = self.table(
            "adds", f"party_day bigint, day timestamp, {_ADD_SCHEMA}"
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        sorted_ids = sort_array(array(*self.parties).cast("array<bigint>"))
        return df.withColumn("party_day", xxhash64(sorted_ids, "day"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_valid_adds(stream), "event_id")

    def keep(self, batch: DataFrame, version: int) -> None:
        self.adds.commit(
            version,
            self._filed(batch.withColumn("day", _truncate_to_day("event_time"))),
        )

    def kept(self, before: int, lookup_keys: DataFrame) -> DataFrame:
        """Return the adds stored ``before`` a version that match ``lookup_keys`` on ``day`` and ``parties``."""
        return self.adds.read(before, only=self._filed(lookup_keys)).drop("party_day")


class AddSessionStream(_AddStream):
    """Groups each user's adds into sessions. A late add can extend a session or merge two sessions."""

    parties = ("user_id",)

    def __init__(
        self, spark: SparkSession, store_dir: str, gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, store_dir, gap=gap)
        self.gap = gap
        session_schema = "user_id bigint, first_at timestamp, last_at timestamp, add_count bigint, target_count bigint"
        self.sessions = self.table("sessions", session_schema, ["user_id", "first_at"])

    def apply(self, batch: DataFrame, version: int) -> None:
        self.keep(batch, version)
        # Only sessions that overlap a day within one gap of a new add can change. Rebuild them from the days they span.
        nearby_days = _explode_days(
            shift_timestamp("event_time", -self.gap),
            shift_timestamp("event_time", self.gap),
        )
        existing_sessions = self.sessions.read(version, only=batch.select("user_id"))
        session_days = _explode_days(col("first_at"), col("last_at"))
        sessions_by_day = materialize(
            existing_sessions.select(*self.sessions.keys, "last_at", session_days)
        )
        affected_days = sessions_by_day.join(
            batch.select("user_id", nearby_days).distinct(), ["user_id", "day"], "semi"
        )
        affected_keys = materialize(affected_days.select(self.sessions.keys).distinct())

        # Sessions are more than one gap apart, which bounds the list collected per user and day.
        day_groups = sessions_by_day.join(affected_keys, self.sessions.keys).groupBy(
            "day", "user_id"
        )
        spans = materialize(
            day_groups.agg(collect_list(struct("first_at", "last_at")).alias("spans"))
        )
        stored_adds = salted_join(
            self.kept(version, spans.drop("spans")), spans, ["day", "user_id"]
        )
        session_adds = stored_adds.filter(
            "exists(spans, span -> event_time BETWEEN span.first_at AND span.last_at)"
        )
        columns = [*LINK_KEYS, "event_time"]
        rebuilt_sessions = add_sessions(
            materialize(session_adds.select(columns).union(batch.select(columns))),
            self.gap,
        )
        changes = rebuilt_sessions.join(affected_keys, self.sessions.keys, "full")
        self.sessions.commit(
            version, changes.withColumn(DELETED, col("add_count").isNull())
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class ReciprocatedAddStream(_AddStream):
    """Matches each add with the add that reciprocated it, if any, regardless of arrival order."""

    parties = LINK_KEYS

    def __init__(
        self, spark: SparkSession, store_dir: str, within: timedelta = REPLY_WINDOW
    ):
        super().__init__(spark, store_dir, within=within)
        self.within = within
        self.matches = self.table(
            "matches",
            f"{_ADD_SCHEMA}, reply_event_id bigint, replied_at timestamp",
            ["event_id"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.keep(batch, version)
        # A new add can reciprocate adds up to one window earlier, whose own replies can be up to one window later.
        event_time, window_start, window_end = col("event_time"), *(
            shift_timestamp("event_time", sign * self.within) for sign in (-1, 1)
        )
        lookback_ranges = batch.select(
            *ordered_pair(*LINK_KEYS),
            window_start.alias("since"),
            event_time,
            _explode_days(window_start, event_time),
        )
        affected_ranges = lookback_ranges.groupBy(*PAIR_KEYS, "day").agg(
            F.min("since").alias("since"), F.max(event_time).alias("event_time")
        )
        affected_ranges = materialize(affected_ranges)
        lookup_days = affected_ranges.select(
            *PAIR_KEYS, _explode_days(col("day"), window_end)
        )
        candidate_adds = self.kept(
            version + 1,
            lookup_days.select(
                "day", explode_variants(LINK_KEYS, PAIR_KEYS, PAIR_KEYS[::-1])
            ),
        )
        matched_adds = returned_adds(materialize(candidate_adds), self.within).select(
            "*", *ordered_pair(*LINK_KEYS)
        )
        range_bounds = affected_ranges.withColumnRenamed("event_time", "until")
        adds_with_bounds = salted_join(
            materialize(matched_adds), range_bounds, [*PAIR_KEYS, "day"]
        )
        affected_matches = adds_with_bounds.filter("event_time BETWEEN since AND until")
        self.matches.commit(version, affected_matches)

    def result(self) -> DataFrame:
        return self.matches.read().drop("event_time")
