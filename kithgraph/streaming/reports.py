"""Streaming jobs that incrementally update the reports as export lines or lookup requests arrive."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, size

from kithgraph.analytics.lookups import (
    REQUEST_COLUMNS,
    PairRequests,
    is_valid_user_pair,
)
from kithgraph.functions.dates import age_on
from kithgraph.functions.text import address, format_details
from kithgraph.maintenance.refresh import links_to_reassess, mutual_friends_around
from kithgraph.operators.adjacency import (
    LINK_KEYS,
    PAIR_KEYS,
    collect_friends,
    to_links,
)
from kithgraph.operators.ages import youngest_friends
from kithgraph.operators.lists import (
    FriendLists,
    StoredLists,
    explode_shared,
    pair_friend_lists,
)
from kithgraph.operators.network import join_friend_attributes
from kithgraph.operators.profiles import latest_profiles, parse_birth_dates
from kithgraph.plans.ranking import DEFAULT_K, ranked_top_k, top_k_per_group
from kithgraph.plans.scratch import Snapshot, materialize, scratch_scope
from kithgraph.plans.skew import HotKeys
from kithgraph.sources.export import (
    LINE_SCHEMA,
    parse_friend_lines,
    parse_profile_lines,
)
from kithgraph.sources.logs import REQUEST_SCHEMA
from kithgraph.sources.stored import INITIAL_VERSION
from kithgraph.streaming.job import StreamJob, deduplicate_stream

log = logging.getLogger(__name__)

_RANKING_SHARDS = 2**16


class MutualFriendStream(StreamJob):
    """Maintain the mutual friends of every pair from an append-only stream of friend lines."""

    schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.links = self.table(
            "links", "user_id bigint, friend_id bigint", found_by=LINK_KEYS
        )
        self.mutual = self.table(
            "mutual",
            "user_a bigint, user_b bigint, mutual_friends array<bigint>",
            PAIR_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_friend_lines(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.links.commit_unseen(version, to_links(batch))
        changed_users = self.links.changes(version).select("user_id")
        self.mutual.commit(
            version,
            mutual_friends_around(partial(self.links.read, version + 1), changed_users),
        )

    def result(self) -> DataFrame:
        return self.mutual.read()


class MutualFriendTextStream(MutualFriendStream):
    """A :class:`MutualFriendStream` that reads friend lists from plain text files."""

    file_format = "text"
    schema = "line string"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Lines only add links, so their order in the export does not matter.
        return super().prepare(stream.withColumn("line_id", lit(0)))


class YoungestFriendStream(StreamJob):
    """Maintain each user's minimum friend age and the top-k users from streamed profile lines and static links.

    A corrected birth date can raise a minimum, so users who list a changed id are fully recomputed. A user can
    drop out of the top k, so each shard of users stores its own top k, and only changed shards are re-ranked.
    """

    schema = LINE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        adjacency: DataFrame,
        as_of: date,
        k: int = DEFAULT_K,
    ):
        super().__init__(spark, store_dir, as_of=as_of, k=k)
        self.as_of, self.k = as_of, k
        result_schema = "user_id bigint, address string, min_friend_age int"
        self.links = self.table(
            "links", "user_id bigint, friend_id bigint", found_by=LINK_KEYS
        )
        self.ages = self.table(
            "ages",
            "user_id bigint, line_id bigint, address string, age int",
            ["user_id"],
        )
        self.youngest = self.table(
            "youngest", f"shard int, {result_schema}", ["user_id"]
        )
        self.contenders = self.table(
            "contenders", f"shard int, place int, {result_schema}", ["shard", "place"]
        )
        self.leaders = self.table("leaders", f"place int, {result_schema}", ["place"])
        self.rejected = self.table(
            "rejected", "line_id bigint, user_id bigint, dob_raw string"
        )

        self.links.commit(INITIAL_VERSION, to_links(adjacency))
        users = self.links.read().select("user_id").distinct()
        self._store(
            INITIAL_VERSION,
            users.selectExpr("user_id", "NULL AS address", "NULL AS min_friend_age"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_profile_lines(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        accepted, rejected = parse_birth_dates(batch)
        self.rejected.commit(version, rejected)
        if skipped := self.rejected.changes(version).count():
            log.warning(
                "skipped %d profile lines with an invalid birth date; see %s",
                skipped,
                self.rejected.folder,
            )
        with_age = accepted.withColumns(
            {"address": address(), "age": age_on(col("dob"), self.as_of)}
        )
        self.ages.commit_newer(version, with_age, ["line_id"])
        changed_users = self.ages.changes(version).select("user_id")
        _, links = links_to_reassess(
            partial(self.links.read, None), changed_users, changed_users
        )
        ages = self.ages.read(
            version + 1, only=links.select(explode(array(*LINK_KEYS)).alias("user_id"))
        )
        self._store(version, youngest_friends(links, materialize(ages)))

    def _store(self, version: int, min_ages: DataFrame) -> None:
        if self.leaders.has(version):
            return
        ranking_args = "min_friend_age", ["user_id"], self.k
        self.youngest.commit(
            version,
            min_ages.withColumn("shard", pmod(F.hash("user_id"), _RANKING_SHARDS)),
        )
        changed_shards = self.youngest.read(
            version + 1, only=self.youngest.changes(version).select("shard")
        )
        self.contenders.commit(
            version, top_k_per_group(changed_shards, "shard", *ranking_args)
        )
        self.leaders.commit(
            version, ranked_top_k(self.contenders.read(version + 1), *ranking_args)
        )

    def result(self) -> DataFrame:
        return self.youngest.read().drop("shard")


class RequestDetailStream(StreamJob):
    """Answer each lookup request once with the names and states of the pair's mutual friends in a static export."""

    schema = REQUEST_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        adjacency: DataFrame,
        records: DataFrame,
    ):
        super().__init__(spark, store_dir)
        answer_schema = "request_id bigint, viewer_id bigint, target_id bigint, shared_count bigint, details string"
        self.answers = self.table("answers", answer_schema)
        self.lists = self.table("lists", StoredLists.SCHEMA)
        self.profiles = self.table(
            "profiles", "user_id bigint, name string, state string"
        )
        if not self.lists.has(INITIAL_VERSION):
            with scratch_scope(spark):
                self.lists.commit(
                    INITIAL_VERSION,
                    FriendLists(materialize(to_links(adjacency))).counted_blocks,
                )
        self.profiles.commit(INITIAL_VERSION, latest_profiles(records, "name", "state"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.filter(is_valid_user_pair()).select(REQUEST_COLUMNS), "request_id"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        reqs = PairRequests(batch)
        lists = StoredLists(
            self.lists.read(
                only=reqs.pairs.select(explode(array(*PAIR_KEYS)).alias("user_id"))
            )
        )
        mutual = Snapshot(
            explode_shared(pair_friend_lists(reqs.pairs, lists, reqs.hot_users))
        )
        # The intersection of two friend lists is usually small, so read profiles only for the mutual friends.
        profiles = self.profiles.read(
            only=mutual.rows.selectExpr("friend_id AS user_id")
        )
        hot_keys = HotKeys.find(mutual.rows, "friend_id", at_most=mutual.count)
        enriched = join_friend_attributes(
            mutual.rows, profiles.withColumn("has_profile", lit(True)), hot_keys
        )
        grouped = collect_friends(
            enriched, PAIR_KEYS, ["name", "state", "has_profile"], "details"
        )
        formatted = format_details(
            F.filter("details", lambda friend: friend["has_profile"])
        )
        per_pair = grouped.select(
            *PAIR_KEYS,
            size("details").alias("shared_count"),
            formatted.alias("details"),
        )
        self.answers.commit(
            version, reqs.answer(per_pair).fillna({"shared_count": 0, "details": "[]"})
        )

    def result(self) -> DataFrame:
        return self.answers.read()
