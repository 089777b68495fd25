"""Entry points for running the approximate queries on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.estimates import similarity, summaries, triangles
from kithgraph.operators.adjacency import to_links
from kithgraph.plans.scratch import scratch_path
from kithgraph.sources.files import publish


def approx_triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the network's triangle count and the mean number of common neighbours per pair."""
    return triangles.estimate_triangles(Dataset(spark, sf_dir).network)


def approx_similar_friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users with similar friend lists, such as cloned accounts, whether or not they are connected."""
    return similarity.similar_friend_lists(Dataset(spark, sf_dir).network)


def approx_request_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the friend list similarity of each requested pair from persisted per-user sketches."""
    dataset = Dataset(spark, sf_dir)
    sketches = publish(
        similarity.build_friend_sketches(to_links(dataset.adjacency)),
        scratch_path(spark, "sketches"),
    )
    return similarity.estimate_overlap(sketches, dataset.requests)


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct users who changed their friend lists over rolling 1-, 7- and 28-day windows."""
    return summaries.active_users(Dataset(spark, sf_dir).events)
