"""Entry point for running a streaming job from input and output paths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.sources.export import read_adjacency, read_profiles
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
    MutualFriendTextStream,
    RequestDetailStream,
    YoungestFriendStream,
)

# Maps each stream name to its job class and the static inputs that the job requires.
STREAMS: dict[str, tuple[type[StreamJob], tuple[str, ...]]] = {
    "mutual-friends": (MutualFriendStream, ()),
    "mutual-friends-text": (MutualFriendTextStream, ()),
    "min-friend-age": (YoungestFriendStream, ("adjacency", "as_of")),
    "request-details": (RequestDetailStream, ("adjacency", "records")),
    "friend-counts": (FriendCountStream, ("adjacency",)),
    "hourly-activity": (HourlyActivityStream, ()),
    "trending-users": (TrendingUserStream, ()),
    "state-moves": (StateMoveStream, ("records",)),
    "add-sessions": (AddSessionStream, ()),
    "returned-adds": (ReciprocatedAddStream, ()),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox_dir: str,
    store_dir: str,
    *,
    friends_path: str | None = None,
    profiles_path: str | None = None,
    as_of: date | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job over the files in an input folder, resuming from its stored state.

    The job stops after processing all available files, unless ``every`` sets a trigger interval such as "1 minute".
    """
    job_class, required_inputs = STREAMS[stream]
    inputs = {
        "adjacency": friends_path and read_adjacency(spark, friends_path),
        "records": profiles_path and read_profiles(spark, profiles_path),
        "as_of": as_of,
    }
    option_names = {
        "adjacency": "friends_path",
        "records": "profiles_path",
        "as_of": "as_of",
    }
    if missing := [
        option_names[name] for name in required_inputs if inputs[name] is None
    ]:
        raise ValueError(f"the {stream} stream needs {' and '.join(missing)}")
    job = job_class(
        spark, store_dir, **{name: inputs[name] for name in required_inputs}
    )
    job.start(inbox_dir, files_per_batch, state_partitions, every).awaitTermination()
    return job.result()
