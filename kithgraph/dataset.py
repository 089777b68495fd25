"""Access to a dataset directory, which stores the archived export and the change logs as Parquet tables."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.adjacency import to_edges, to_links, drop_self_links
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize, scratch_path
from kithgraph.sources.export import (
    LINE_SCHEMA,
    read_adjacency,
    read_lines,
    read_profiles,
    write_lines,
)
from kithgraph.sources.logs import (
    EVENT_SCHEMA,
    REQUEST_SCHEMA,
    REVIEW_SCHEMA,
    UPDATE_SCHEMA,
)

# Default as-of date for age calculations in the built-in queries, fixed so that results are reproducible.
REPORT_DATE = date(2025, 6, 15)

TABLE_SCHEMAS = {
    "friend_lines": LINE_SCHEMA,
    "profile_lines": LINE_SCHEMA,
    "friend_events": EVENT_SCHEMA,
    "profile_updates": UPDATE_SCHEMA,
    "pair_requests": REQUEST_SCHEMA,
    "account_reviews": REVIEW_SCHEMA,
}


class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``. Only the tables that a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def as_text(self, name: str, *, in_order: bool) -> str:
        """Write an archived export table to a scratch directory as text files and return the directory path."""
        folder = scratch_path(self.spark, name)
        write_lines(read_lines(self.spark, self.path(name)), folder, in_order=in_order)
        return folder

    @property
    def adjacency(self) -> DataFrame:
        return read_adjacency(self.spark, self.path("friend_lines"))

    @property
    def edges(self) -> DataFrame:
        """All adjacency list entries except self-links, for jobs that tolerate duplicates."""
        return drop_self_links(to_edges(self.adjacency))

    @cached_property
    def links(self) -> DataFrame:
        """Deduplicated links, for jobs that do not need the full :attr:`network`."""
        return materialize(to_links(self.adjacency))

    @cached_property
    def network(self) -> Network:
        return Network.from_adjacency(self.adjacency)

    @property
    def records(self) -> DataFrame:
        return read_profiles(self.spark, self.path("profile_lines"))

    @property
    def events(self) -> DataFrame:
        return self.table("friend_events")

    @property
    def updates(self) -> DataFrame:
        return self.table("profile_updates")

    @property
    def requests(self) -> DataFrame:
        return self.table("pair_requests")

    @property
    def reviews(self) -> DataFrame:
        return self.table("account_reviews")
