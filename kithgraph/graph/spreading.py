"""Breadth-first algorithms: single-source shortest paths and imputation of missing states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kithgraph.graph.messages import Courier
from kithgraph.operators.network import Network, join_friend_attributes
from kithgraph.plans.ranking import top_k
from kithgraph.plans.scratch import Snapshot, materialize, union_snapshots


def majority_vote(votes: DataFrame, value_col: str) -> DataFrame:
    """Return the mode of ``value_col`` per ``user_id``, smallest on ties. Votes are aggregated before any shuffle."""
    vote_counts = votes.groupBy("user_id", value_col).count()
    return vote_counts.groupBy("user_id").agg(
        expr(f"min(struct(-count, {value_col})).{value_col} AS {value_col}")
    )


def degrees_of_separation(network: Network, source_id: int | None = None) -> DataFrame:
    """Return ``(user_id, hops, via_id)``: each user's distance from the source and predecessor on a shortest path.

    The source defaults to the highest-degree user. Both values are null for unreachable users.
    """
    users = network.degrees
    source = (
        top_k(users, "degree", ["user_id"], 1)
        if source_id is None
        else users.filter(col("user_id") == source_id)
    )
    frontiers = [
        Snapshot(
            source.selectExpr("user_id", "0 AS hops", "CAST(NULL AS bigint) AS via_id")
        )
    ]
    with Courier(network) as courier:
        while frontiers[-1].count:
            messages_by_user = courier.send(
                frontiers[-1].rows.select("user_id")
            ).groupBy("user_id")
            candidates = messages_by_user.agg(
                lit(len(frontiers)).alias("hops"), F.min("sender_id").alias("via_id")
            )
            # A frontier's neighbours lie in the previous, same or next frontier, so older ones need not be read.
            frontiers.append(
                Snapshot(
                    candidates.join(union_snapshots(frontiers[-2:]), "user_id", "anti")
                )
            )
    return users.select("user_id").join(union_snapshots(frontiers), "user_id", "left")


def fill_missing_states(network: Network, states: DataFrame) -> DataFrame:
    """Return ``(user_id, state, round_no)`` for every user without a known state; both null if none can be imputed.

    In each round, users adjacent to someone with a state take the most frequent state among their neighbours. Only
    states from the latest round need to vote, since a neighbour from an earlier round would already have filled the
    user's state.
    """
    frontier = materialize(states)
    missing_users = materialize(
        network.degrees.select("user_id").join(frontier, "user_id", "anti")
    )
    edges = materialize(
        network.hubs.join(network.neighbours, missing_users, "user_id", "semi")
    )
    rounds: list[Snapshot] = []
    while not rounds or rounds[-1].count:
        imputed = majority_vote(
            join_friend_attributes(edges, frontier, network.hubs, "inner"), "state"
        )
        if rounds:
            imputed = imputed.join(union_snapshots(rounds[-2:]), "user_id", "anti")
        rounds.append(Snapshot(imputed.withColumn("round_no", lit(len(rounds) + 1))))
        frontier = rounds[-1].rows.drop("round_no")
    return missing_users.join(union_snapshots(rounds), "user_id", "left")
