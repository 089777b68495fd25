"""Friend circles: the connected components of each user's ego network, excluding the user."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from kithgraph.functions.rows import explode_variants
from kithgraph.graph.components import label_components
from kithgraph.graph.triangles import RankedGraph
from kithgraph.operators.adjacency import PAIR_KEYS
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.skew import HotKeys
from kithgraph.plans.tasks import task_count
from kithgraph.settings import HOT_KEY_ROWS

# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 16
_MAX_TASK_FRACTION = 0.1


def _find_ego_components_in_bucket(edges: pa.Table) -> pa.Table:
    """Find the connected components of a bucket of complete ego networks at once, by hooking and pointer jumping."""
    ego_ids = np.tile(edges["owner"].to_numpy(), 2)
    member_ids = np.concatenate(
        [edges[endpoint].to_numpy() for endpoint in ("user_a", "user_b")]
    )
    order = np.lexsort((member_ids, ego_ids))
    ego_ids = ego_ids[order]
    member_ids = member_ids[order]
    is_new_node = np.r_[
        True, (ego_ids[1:] != ego_ids[:-1]) | (member_ids[1:] != member_ids[:-1])
    ]
    node_indices = np.empty_like(order)
    node_indices[order] = np.cumsum(is_new_node) - 1
    src, dst = node_indices.reshape(2, -1)

    parent = np.arange(is_new_node.sum())
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    roots, sizes = np.unique(parent, return_counts=True)
    return pa.table(
        {
            "user_id": ego_ids[is_new_node][roots],
            "circle_id": member_ids[is_new_node][roots],
            "circle_size": sizes,
        }
    )


def friend_circles(network: Network) -> DataFrame:
    """Return ``(user_id, circle_id, circle_size)``, where ``circle_id`` is the circle's smallest member id.

    Each triangle adds one edge to the ego network of each of its vertices. Most ego networks are small, so many are
    processed in a single task. Those with too many edges are labelled together by distributed graph contraction.
    """
    triangles = Snapshot(RankedGraph(network).triangles())
    ego_edge_cols = explode_variants(
        ["owner", *PAIR_KEYS],
        ["low", "mid", "high"],
        ["mid", "low", "high"],
        ["high", "low", "mid"],
    )
    # Add a self-loop for each neighbour so that isolated neighbours are retained.
    edges = triangles.rows.select(ego_edge_cols).union(
        network.neighbours.select("user_id", "friend_id", "friend_id")
    )
    edge_count = 3 * triangles.count + 2 * network.pair_count
    num_tasks = task_count(network.spark, edge_count)
    max_local_edges = max(
        HOT_KEY_ROWS.get(network.spark), edge_count / num_tasks * _MAX_TASK_FRACTION
    )
    large_egos = Snapshot(
        edges.groupBy("owner").count().filter(col("count") > max_local_edges)
    )

    def find_components_by_bucket(df: DataFrame) -> DataFrame:
        buckets = df.groupBy(
            pmod(xxhash64("owner"), lit(num_tasks * _BUCKETS_PER_TASK))
        )
        return buckets.applyInArrow(
            _find_ego_components_in_bucket,
            "user_id bigint, circle_id bigint, circle_size bigint",
        )

    if not large_egos.count:
        return find_components_by_bucket(edges)
    hot_keys = HotKeys.from_counts(large_egos.rows, "owner", col("count"))
    labels = label_components(
        materialize(hot_keys.join(edges, large_egos.rows, "owner", "semi")), ["owner"]
    )
    large_ego_circles = (
        labels.groupBy("owner", "label").agg(F.min("user_id"), count("*")).drop("label")
    )
    return find_components_by_bucket(
        hot_keys.join(edges, large_egos.rows, "owner", "anti")
    ).union(large_ego_circles)
