"""Schemas, readers and row validation for the logs of activity after the export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

EVENT_SCHEMA = "event_id bigint, user_id bigint, friend_id bigint, event_type string, event_time timestamp, logged_at timestamp"
UPDATE_SCHEMA = (
    "update_id bigint, user_id bigint, change_type string, name string, street string, city string, "
    "state string, dob_raw string, changed_at timestamp, logged_at timestamp"
)
REQUEST_SCHEMA = (
    "request_id bigint, viewer_id bigint, target_id bigint, requested_at timestamp"
)
REVIEW_SCHEMA = "review_id bigint, user_id bigint, is_fake boolean"

# Changes are applied in event-time order, regardless of when they were logged.
EVENT_ORDER = ("event_time", "event_id")
UPDATE_ORDER = ("changed_at", "update_id")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(str(path))


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UPDATE_SCHEMA).parquet(str(path))


def is_valid_event() -> Column:
    """Return a null-safe predicate for an add or remove between two different users that has a timestamp."""
    is_valid = (
        (col("user_id") != col("friend_id"))
        & col("event_time").isNotNull()
        & col("event_type").isin("add", "remove")
    )
    return is_valid.eqNullSafe(True)


def is_valid_update() -> Column:
    """Return a null-safe predicate for an upsert or delete that has a user id and a timestamp."""
    is_valid = (
        col("user_id").isNotNull()
        & col("changed_at").isNotNull()
        & col("change_type").isin("upsert", "delete")
    )
    return is_valid.eqNullSafe(True)


def is_add() -> Column:
    return col("event_type") == "add"


def is_upsert() -> Column:
    return col("change_type") == "upsert"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid link events. Redelivered duplicates are kept, since they do not affect most consumers."""
    return events.filter(is_valid_event())


def filter_valid_adds(events: DataFrame) -> DataFrame:
    """Return ``(event_id, user_id, friend_id, event_time)`` for the valid add events, including duplicates."""
    return (
        filter_valid_events(events)
        .filter(is_add())
        .select("event_id", "user_id", "friend_id", "event_time")
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the valid profile updates, including duplicates."""
    return updates.filter(is_valid_update())


def account_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, is_fake)`` with the latest non-null review label for each account."""
    labeled_reviews = reviews.filter(col("is_fake").isNotNull())
    return labeled_reviews.groupBy("user_id").agg(
        max_by("is_fake", "review_id").alias("is_fake")
    )
