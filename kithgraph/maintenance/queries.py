"""Maintenance jobs that run on a dataset folder, loading the export into scratch storage and applying the logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.functions.ids import format_ids
from kithgraph.maintenance import history
from kithgraph.maintenance.profiles import ProfileStore
from kithgraph.plans.scratch import scratch_path
from kithgraph.sources.files import publish
from kithgraph.sources.replay import split_by_arrival


def upsert_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the upserts and deletes batch by batch and return the current profiles."""
    dataset = Dataset(spark, sf_dir)
    store = ProfileStore(spark, scratch_path(spark, "store"))
    store.load(dataset.records)
    for batch_no, updates in enumerate(
        split_by_arrival(dataset.updates, "logged_at"), start=1
    ):
        store.merge(batch_no, updates)
    return store.current()


def address_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table of every address each user has had, with its validity period."""
    dataset = Dataset(spark, sf_dir)
    return publish(
        history.address_history(dataset.records, dataset.updates),
        scratch_path(spark, "history"),
    )


def link_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table of the periods during which each link existed."""
    dataset = Dataset(spark, sf_dir)
    return publish(
        history.link_history(dataset.edges, dataset.events),
        scratch_path(spark, "history"),
    )


def daily_network_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and reciprocity of the network at the end of each day."""
    dataset = Dataset(spark, sf_dir)
    return history.daily_network_growth(dataset.edges, dataset.events)


def shared_friends_at_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each added link, return the shared friend count at that time and whether the reverse link existed."""
    dataset = Dataset(spark, sf_dir)
    return history.shared_friends_at_add(dataset.edges, dataset.events)
