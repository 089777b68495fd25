"""Standalone queries that run each operator on a dataset directory. Array columns are returned as strings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.functions.ids import format_ids
from kithgraph.functions.text import format_details
from kithgraph.operators import adjacency, ages, lists, mutual, profiles
from kithgraph.plans import ranking
from kithgraph.plans.scratch import materialize, scratch_path
from kithgraph.sources import reports


def users_with_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed adjacency rows that have at least one friend."""
    friend_lists = adjacency.users_with_friends(Dataset(spark, sf_dir).adjacency)
    return friend_lists.withColumn("friends", format_ids("friends"))


def to_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per link from a user to a friend."""
    return adjacency.to_links(Dataset(spark, sf_dir).adjacency)


def pair_friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pair's number of friend lists (one or two), their sizes, and the size of their intersection."""
    return mutual.pair_list_sizes(Dataset(spark, sf_dir).network)


def intersect_friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Intersect the friend lists of every pair of users who list each other."""
    intersections = lists.intersect_friend_lists(
        mutual.two_way_lists(Dataset(spark, sf_dir).network)
    )
    return intersections.withColumn("mutual_friends", format_ids("mutual_friends"))


def mutual_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the mutual friends of every pair."""
    return mutual.count_mutual_friends(Dataset(spark, sf_dir).network)


def top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten users who list the most friends."""
    counts = (
        to_edges(spark, sf_dir).groupBy("user_id").agg(count("*").alias("friend_count"))
    )
    return ranking.ranked_top_k(counts, "friend_count", ["user_id"])


def sort_by_pair_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every pair with its report key, sorted lexicographically by that key within each partition."""
    pairs = adjacency.canonical_pairs(Dataset(spark, sf_dir).edges)
    return reports.sort_by_pair_key(pairs).select(
        reports.pair_key().alias("pair_key"), *adjacency.PAIR_KEYS
    )


def last_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest profile record for each user."""
    return ranking.last_by_key(Dataset(spark, sf_dir).records, ["user_id"], ["line_id"])


def profile_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name, state and address from each user's latest profile."""
    return profiles.profile_attributes(
        profiles.latest_profiles(Dataset(spark, sf_dir).records)
    )


def user_ages(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the address and age of every user with a valid birth date."""
    return profiles.user_ages(Dataset(spark, sf_dir).records, as_of)


def friend_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every user's friends, mutual or not, with each friend's name and state."""
    dataset = Dataset(spark, sf_dir)
    return profiles.friend_details(
        dataset.links, profiles.latest_profiles(dataset.records, "name", "state")
    )


def collect_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect the names and states of every user's friends into pages of up to 100."""
    dataset = Dataset(spark, sf_dir)
    pages = profiles.friend_pages(
        dataset.links, profiles.latest_profiles(dataset.records, "name", "state")
    )
    return pages.withColumn("details", format_details("details"))


def join_user_profiles(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Full outer join friend lists with addresses and ages."""
    dataset = Dataset(spark, sf_dir)
    joined = profiles.join_user_profiles(
        dataset.adjacency, profiles.user_ages(dataset.records, as_of)
    )
    return joined.withColumn("friends", format_ids("friends"))


def tagged_union(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Union the valid rows of both inputs, tagging each with its source."""
    dataset = Dataset(spark, sf_dir)
    return profiles.tagged_union(dataset.adjacency, dataset.records, as_of).withColumn(
        "friends", format_ids("friends")
    )


def friend_ages(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return every link with the friend's age, or null if it is unknown."""
    return ages.friend_ages(
        Dataset(spark, sf_dir).links, user_ages(spark, sf_dir, as_of=as_of)
    )


def min_friend_age(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the minimum friend age for every user with at least one friend."""
    return ages.min_friend_age(
        ages.friend_ages(
            Dataset(spark, sf_dir).edges, user_ages(spark, sf_dir, as_of=as_of)
        )
    )


def attach_address(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Join each user's minimum friend age with the user's own address."""
    return ages.youngest_friends(
        Dataset(spark, sf_dir).edges, materialize(user_ages(spark, sf_dir, as_of=as_of))
    )


def write_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the youngest-friend report and return its raw lines."""
    report_dir = scratch_path(spark, "report")
    reports.write_report(
        attach_address(spark, sf_dir), report_dir, reports.YOUNGEST_FRIENDS
    )
    return spark.read.text(report_dir).toDF("line")


def read_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the mutual-friend counts of all pairs as a text report and read them back as typed rows."""
    report_dir = scratch_path(spark, "report")
    reports.write_report(
        mutual_counts(spark, sf_dir), report_dir, reports.MUTUAL_COUNTS
    )
    return reports.read_report(spark, report_dir, reports.MUTUAL_COUNTS)
