"""Structural network metrics: degrees, triangles and reciprocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    lit,
    size,
    try_divide,
    var_pop,
    when,
)

from kithgraph.functions.rows import union_all
from kithgraph.graph.triangles import RankedGraph
from kithgraph.operators.network import Network, join_friend_attributes


def user_clustering(network: Network) -> DataFrame:
    """Return ``(user_id, degree, triangles, clustering)``, with each user's local clustering coefficient."""
    triangle_vertices = (
        RankedGraph(network)
        .triangles()
        .select(explode(array("low", "mid", "high")).alias("user_id"))
    )
    grouped = union_all([network.degrees, triangle_vertices]).groupBy("user_id")
    per_user = grouped.agg(
        F.max("degree").alias("degree"), (count("*") - 1).alias("triangles")
    )
    max_triangles = col("degree") / 2 * (col("degree") - 1)
    return per_user.withColumn(
        "clustering",
        when(max_triangles > 0, col("triangles") / max_triangles).otherwise(0.0),
    )


def network_summary(network: Network) -> DataFrame:
    """Return one row of network statistics: size, reciprocity, triangles and degree correlation (assortativity)."""
    graph = RankedGraph(network)
    metric_inputs = union_all(
        [
            network.degrees.select("degree"),
            network.one_way_pairs.select(lit(1).alias("one_way")),
            graph.edges.selectExpr(
                "stack(2, low_degree, mid_degree, mid_degree, low_degree) AS (near, far)"
            ),
            graph.apexes().select(size("apexes").alias("closed")),
        ]
    )
    triangle_count = coalesce(F.sum("closed"), lit(0))
    # Each edge is included in both directions, so both endpoint degrees have the same variance.
    correlation = try_divide(covar_pop("near", "far"), var_pop("near"))
    return metric_inputs.agg(
        count("degree").alias("user_count"),
        (count("near") - count("one_way")).alias("link_count"),
        expr("count(near) DIV 2").alias("pair_count"),
        count("one_way").alias("one_way_pairs"),
        count_if(col("degree") == 0).alias("isolated_users"),
        coalesce(F.max("degree"), lit(0)).alias("max_degree"),
        triangle_count.alias("triangles"),
        try_divide(
            3 * triangle_count, F.sum(col("degree") / 2 * (col("degree") - 1))
        ).alias("transitivity"),
        when(F.min("near") < F.max("near"), correlation).alias("degree_correlation"),
    )


def degree_distribution(network: Network) -> DataFrame:
    """For each degree, return the user count, the share of users at or above it, and neighbour degree statistics."""
    neighbour_degrees = join_friend_attributes(
        network.neighbours,
        network.degrees.toDF("user_id", "around"),
        network.hubs,
        "inner",
    )
    per_user = (
        union_all([neighbour_degrees, network.degrees.filter("degree = 0")])
        .groupBy("user_id")
        .agg(count("around").alias("degree"), avg("around").alias("around"))
    )
    per_degree = per_user.groupBy("degree").agg(
        count("*").alias("user_count"),
        avg("around").alias("mean_neighbour_degree"),
        count_if(col("around") > col("degree")).alias("outdone_users"),
    )
    # The unpartitioned window is safe: a graph with m edges has at most 2 * sqrt(m) + 1 distinct degrees.
    cumulative_share = F.sum("user_count").over(Window.orderBy(desc("degree"))) / max(
        network.user_count, 1
    )
    return per_degree.select(
        "degree",
        "user_count",
        cumulative_share.alias("share_at_least"),
        "mean_neighbour_degree",
        "outdone_users",
    )
