"""Connected components of linked rows, each labelled with its smallest id.

Each task reduces the links it finds to a spanning forest, so a cluster of n near-duplicates emits n links rather than
n squared. The resulting star graphs are then merged across tasks, which takes few iterations as they are already flat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least

from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import HotKeys


class UnionFind:
    """Disjoint sets over the rows of one task. ``roots`` maps each row to the smallest row index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _orient_links_to_smaller_id(links: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return links.filter("node != parent").select(*endpoints, *extra_cols)


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for each non-root id in ``links``, with the smallest id of its component as parent.

    Each iteration finds the minimum parent of every node. The link to that parent is shortcut to the parent's own
    minimum parent, and the node's other links are rewired to the minimum parents of both endpoints. Iteration stops
    when every component is a star (see Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components").
    """
    state = Snapshot(_orient_links_to_smaller_id(links))
    while state.count:
        min_parents_df = state.rows.groupBy("node").agg(F.min("parent").alias("pick"))
        hot_keys = HotKeys.find_among(state.rows, "node", "parent", at_most=state.count)
        joined_df = hot_keys.join(
            hot_keys.join(state.rows, min_parents_df, "node"),
            min_parents_df.toDF("parent", "above"),
            "parent",
            "left",
        )
        rewired_df = joined_df.selectExpr(
            "IF(parent = pick, node, pick) AS node",
            "coalesce(above, parent) AS parent",
            "parent != pick OR above IS NOT NULL AS moved",
        )
        deduplicated_df = (
            _orient_links_to_smaller_id(rewired_df, "moved")
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        state = state.replace(deduplicated_df, moved=count_if("moved"))
        if not state.metrics["moved"]:
            break
    return state.rows.select("node", "parent")
