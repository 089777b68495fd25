"""Queries that replay a dataset table through a streaming job in micro-batches and return the stored result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.functions.ids import format_ids
from kithgraph.plans.scratch import scratch_path
from kithgraph.plans.tasks import task_count
from kithgraph.sources.replay import write_replay_batches
from kithgraph.streaming.adds import AddSessionStream, ReciprocatedAddStream
from kithgraph.streaming.counters import (
    FriendCountStream,
    HourlyActivityStream,
    StateMoveStream,
    TrendingUserStream,
)
from kithgraph.streaming.job import StreamJob
from kithgraph.streaming.reports import (
    MutualFriendStream,
    RequestDetailStream,
    YoungestFriendStream,
)


def _store(spark: SparkSession) -> str:
    return scratch_path(spark, "store")


def _replay(job: StreamJob, df: DataFrame, arrival_col: str) -> DataFrame:
    input_dir = scratch_path(job.spark, "inbox")
    files_per_batch = write_replay_batches(df, arrival_col, input_dir)
    return job.catch_up(
        input_dir,
        files_per_batch=files_per_batch,
        state_partitions=task_count(job.spark, df.count()),
    )


def stream_mutual_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the mutual-friend table as friend-list files arrive."""
    mutual = _replay(
        MutualFriendStream(spark, _store(spark)),
        Dataset(spark, sf_dir).table("friend_lines"),
        "line_id",
    )
    return mutual.withColumn("mutual_friends", format_ids("mutual_friends"))


def stream_min_friend_age(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Incrementally update each user's minimum friend age and the top ten users as profile files arrive."""
    dataset = Dataset(spark, sf_dir)
    job = YoungestFriendStream(spark, _store(spark), dataset.adjacency, as_of)
    return _replay(job, dataset.table("profile_lines"), "line_id")


def stream_request_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer each incoming lookup request with the names and states of the two users' mutual friends."""
    dataset = Dataset(spark, sf_dir)
    job = RequestDetailStream(spark, _store(spark), dataset.adjacency, dataset.records)
    return _replay(job, dataset.requests, "requested_at")


def stream_friend_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each user's friend counts as links are added and removed."""
    dataset = Dataset(spark, sf_dir)
    return _replay(
        FriendCountStream(spark, _store(spark), dataset.adjacency),
        dataset.events,
        "logged_at",
    )


def stream_hourly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count link changes per event-time hour, deduplicating redelivered events and reporting late ones."""
    return _replay(
        HourlyActivityStream(spark, _store(spark)),
        Dataset(spark, sf_dir).events,
        "logged_at",
    )


def stream_trending_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten users added by the most people over a one-day sliding window."""
    return _replay(
        TrendingUserStream(spark, _store(spark)),
        Dataset(spark, sf_dir).events,
        "logged_at",
    )


def stream_state_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running count of users grouped by their state in the export and their current state."""
    dataset = Dataset(spark, sf_dir)
    return _replay(
        StateMoveStream(spark, _store(spark), dataset.records),
        dataset.updates,
        "logged_at",
    )


def stream_add_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's friend adds to expose bursts of mass adding."""
    return _replay(
        AddSessionStream(spark, _store(spark)),
        Dataset(spark, sf_dir).events,
        "logged_at",
    )


def stream_returned_adds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each friend add with the add that reciprocates it within a day, if any."""
    return _replay(
        ReciprocatedAddStream(spark, _store(spark)),
        Dataset(spark, sf_dir).events,
        "logged_at",
    )
