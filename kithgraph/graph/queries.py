"""Entry points that run the graph algorithms on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.dataset import Dataset
from kithgraph.functions.ids import format_ids
from kithgraph.graph import circles, cliques, communities, spreading, walks
from kithgraph.operators.profiles import user_states
from kithgraph.sources.logs import account_labels


def friend_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each user's contacts into circles: the connected components of their ego network without that user."""
    return circles.friend_circles(Dataset(spark, sf_dir).network)


def influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every user's influence with PageRank over the friend-list links."""
    return walks.influence_rank(Dataset(spark, sf_dir).network)


def trust_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate trust from accounts labelled genuine, so that poorly connected suspicious accounts rank low."""
    dataset = Dataset(spark, sf_dir)
    return walks.trust_scores(dataset.network, account_labels(dataset.reviews))


def degrees_of_separation(
    spark: SparkSession, sf_dir: str, *, source_id: int | None = None
) -> DataFrame:
    """Return each user's distance and next hop to the source, which defaults to the highest-degree user."""
    return spreading.degrees_of_separation(Dataset(spark, sf_dir).network, source_id)


def fill_missing_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing state from the states of the user's contacts."""
    dataset = Dataset(spark, sf_dir)
    return spreading.fill_missing_states(dataset.network, user_states(dataset.records))


def close_knit_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cliques of five or more users."""
    return cliques.close_knit_groups(Dataset(spark, sf_dir).network).withColumn(
        "members", format_ids("members")
    )


def label_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every user to a community by label propagation."""
    return communities.label_communities(Dataset(spark, sf_dir).network)


def modularity_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every user to a community by greedy modularity maximization."""
    return communities.modularity_communities(Dataset(spark, sf_dir).network)
