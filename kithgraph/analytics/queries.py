"""Analytics queries that run on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import lookups, shape, ties
from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.functions.ids import format_ids
from kithgraph.operators.profiles import demographics, latest_profiles, user_states


def requested_shared_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shared friends of each requested user pair, whether or not the users are connected."""
    dataset = Dataset(spark, sf_dir)
    results = lookups.requested_shared_friends(dataset.network, dataset.requests)
    return results.withColumn("shared_friends", format_ids("shared_friends"))


def requested_pair_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest path length, up to three hops, for each requested user pair."""
    dataset = Dataset(spark, sf_dir)
    return lookups.requested_pair_distance(dataset.network, dataset.requests)


def duplicate_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate accounts, with their shared friend counts as supporting evidence."""
    dataset = Dataset(spark, sf_dir)
    return lookups.duplicate_accounts(dataset.network, dataset.records)


def closest_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top ten friends by mutual friend count, with their names."""
    dataset = Dataset(spark, sf_dir)
    return ties.closest_friends(
        dataset.network, latest_profiles(dataset.records, "name")
    )


def tie_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each pair by its common neighbours to distinguish strong ties from bridges."""
    return ties.tie_strength(Dataset(spark, sf_dir).network)


def mutual_friend_cohesion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how densely each pair's mutual friends are connected to each other."""
    return ties.mutual_friend_cohesion(Dataset(spark, sf_dir).network)


def mutual_friend_summary(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize each pair's mutual friends: their count, the youngest, and their most common state."""
    dataset = Dataset(spark, sf_dir)
    return ties.mutual_friend_summary(
        dataset.network, demographics(dataset.records, as_of)
    )


def top_mutual_pairs_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten pairs of residents in each state by mutual friend count."""
    dataset = Dataset(spark, sf_dir)
    return ties.top_mutual_pairs_by_state(dataset.network, user_states(dataset.records))


def mutual_count_distribution(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the distribution of mutual friend counts, with the same-state rate and mean age gap for each count."""
    dataset = Dataset(spark, sf_dir)
    return ties.mutual_count_distribution(
        dataset.network, demographics(dataset.records, as_of)
    )


def unfriend_rate_by_mutual_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unfriend rate for each mutual friend count."""
    dataset = Dataset(spark, sf_dir)
    return ties.unfriend_rate_by_mutual_count(dataset.network, dataset.events)


def user_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return shape.user_clustering(Dataset(spark, sf_dir).network)


def network_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the network in one row: size, reciprocity, triangles and degree correlation."""
    return shape.network_summary(Dataset(spark, sf_dir).network)


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the degree distribution and the number of users whose degree is below their neighbours' mean."""
    return shape.degree_distribution(Dataset(spark, sf_dir).network)
