"""Approximate distinct counts and percentiles from mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
)

from kithgraph.functions.dates import utc_day
from kithgraph.sources.logs import filter_valid_events


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28), precision: int = 14
) -> DataFrame:
    """Estimate ``users_<n>d``, the distinct users in the trailing ``n``-day window, for each UTC day with an event.

    Events are scanned once to build one HyperLogLog sketch per day. Longer windows merge the daily sketches.
    """
    events_by_day = filter_valid_events(events).groupBy(
        utc_day("event_time").alias("day")
    )
    exploded_sketches = events_by_day.agg(
        hll_sketch_agg("user_id", precision).alias("users")
    ).withColumn("days_back", explode(sequence(lit(0), lit(max(window_days) - 1))))
    window_sketches = {
        days: hll_union_agg(when(col("days_back") < days, col("users")))
        for days in window_days
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(f"users_{days}d")
        for days, sketch in window_sketches.items()
    ]
    per_day = exploded_sketches.groupBy(date_add("day", "days_back").alias("event_day"))
    return (
        per_day.agg(*estimates, F.min("days_back").alias("idle_days"))
        .filter("idle_days = 0")
        .drop("idle_days")
    )


def min_friend_age_quantiles(
    residents: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return per-state percentiles as ``(state, pct, user_count, min_friend_age)``, with at most 0.1% rank error."""
    quantiles = percentile_approx(
        "min_friend_age", [pct / 100 for pct in percentiles], 1_000
    )
    per_state = (
        residents.filter(col("min_friend_age").isNotNull())
        .groupBy("state")
        .agg(count("*").alias("user_count"), quantiles.alias("ages"))
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "ages")).alias(
        "pct", "min_friend_age"
    )
    return per_state.select("*", by_percentile).select(
        "state", "pct", "user_count", "min_friend_age"
    )
