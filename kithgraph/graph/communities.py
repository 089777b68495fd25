"""Community detection by label propagation and by modularity maximization. Both methods are deterministic."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from kithgraph.functions.arrays import counts_to_offsets, run_offsets
from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.rows import explode_variants
from kithgraph.graph.blocks import Block, BlockGraph, StoredParcels
from kithgraph.operators.adjacency import PAIR_KEYS
from kithgraph.operators.network import (
    Network,
    to_bidirectional_edges,
    join_pair_attributes,
)
from kithgraph.plans.ranking import last_by_key
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.skew import HotKeys, salted_join
from kithgraph.plans.timeline import Timeline

log = logging.getLogger(__name__)

LABEL_PROPAGATION_STEPS = 10
# Merging stops once the total modularity gain of the candidate merges no longer exceeds this threshold.
MIN_MODULARITY_GAIN = 0.001


def _init_labels(network: Network) -> Snapshot:
    return Snapshot(network.degrees.selectExpr("user_id", "user_id AS tag"))


def _most_frequent_labels(block: Block) -> np.ndarray:
    """Return each user's most frequent label among its own and those received. Ties go to the smallest label."""
    tiles = block.received("tag")
    label_arrays = [block["tag"], *(tile["tag"] for tile in tiles)]
    labels, codes = np.unique(np.concatenate(label_arrays), return_inverse=True)
    votes = [np.arange(block.size) * len(labels) + codes[: block.size]]
    for tile, start in zip(
        tiles, counts_to_offsets([len(array) for array in label_arrays])[1:]
    ):
        votes.append(
            tile["receivers"].astype(np.int64) * len(labels)
            + codes[start:][tile["senders"]]
        )
    votes, counts = np.unique(np.concatenate(votes), return_counts=True)
    sort_keys = votes % len(labels) - counts * len(labels)
    return labels[
        np.minimum.reduceat(sort_keys, run_offsets(votes // len(labels))[:-1])
        % len(labels)
    ]


def _send_labels(block: Block, labels: np.ndarray) -> None:
    block.keep(tag=labels)
    block.send(tag=labels)


def _propagate_labels(network: Network, steps: int) -> Snapshot:
    if steps < 1:
        return _init_labels(network)

    def read_labels(block: Block) -> pa.Table:
        return pa.table(
            {"user_id": block["user_id"], "tag": _most_frequent_labels(block)}
        )

    with BlockGraph(network) as graph:
        messages, checkpoint = (
            graph.visit(None, lambda block: _send_labels(block, block["user_id"])),
            None,
        )
        for step in range(1, steps):
            messages = graph.visit(
                messages,
                lambda block: _send_labels(block, _most_frequent_labels(block)),
            )
            if step % LABEL_PROPAGATION_STEPS == 0:
                checkpoint = (
                    checkpoint.replace(messages)
                    if checkpoint
                    else StoredParcels(messages)
                )
                messages = checkpoint.rows
        return Snapshot(
            graph.rows(
                messages,
                read_labels,
                f"{graph.id_field}, {graph.id_field.replace('user_id', 'tag')}",
            )
        )


def label_communities(
    network: Network, steps: int = LABEL_PROPAGATION_STEPS
) -> DataFrame:
    """Return ``(user_id, community_id, community_size)`` computed by synchronous label propagation.

    Each user starts with their own id as a label. In each step, every user adopts the most frequent label among their
    neighbours and themselves. Ties go to the smallest label.
    """
    labels = _propagate_labels(network, steps).rows.withColumnRenamed(
        "tag", "community_id"
    )
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return salted_join(labels, sizes, "community_id").select(
        "user_id", "community_id", "community_size"
    )


class _CommunityGraph:
    """A contracted graph with one node per community, where an edge's ``weight`` counts the pairs between its nodes.

    ``members`` gives the label (``tag``) and ``degree`` of every endpoint of the weighted ``pairs``. A community's
    degree is the sum of its members' degrees, so it is computed first and stored on the edges. Scoring the edges then
    needs no join.
    """

    def __init__(
        self, pairs: DataFrame, members: DataFrame, hot_keys: HotKeys, pair_count: int
    ):
        self._pair_count = pair_count
        self.nodes = Snapshot(
            members.groupBy(col("tag").alias("user_id")).agg(
                F.sum("degree").alias("degree"), count("*").alias("size")
            ),
            chance=F.sum(self._share("degree") * self._share("degree")),
            largest=F.max("size"),
        )
        hot_labels = HotKeys.from_counts(
            self.nodes.rows, "user_id", col("size"), self.nodes.metrics["largest"]
        )
        degrees = self.nodes.rows.selectExpr("user_id AS tag", "degree")
        assignments = Snapshot(hot_labels.join(members.drop("degree"), degrees, "tag"))
        cross_edges = join_pair_attributes(
            pairs.select(*PAIR_KEYS, "weight"), assignments.rows, hot_keys
        ).filter("tag_a != tag_b")
        grouped_edges = cross_edges.groupBy(
            *ordered_pair("tag_a", "tag_b"),
            expr("IF(tag_a < tag_b, degree_a, degree_b) AS degree_a"),
            expr("IF(tag_a < tag_b, degree_b, degree_a) AS degree_b"),
        )
        self.ties = Snapshot(
            grouped_edges.agg(F.sum("weight").alias("weight")), between=F.sum("weight")
        )
        assignments.discard()
        internal_weight = pair_count - (self.ties.metrics["between"] or 0)
        self.modularity = internal_weight / pair_count - self.nodes.metrics["chance"]
        self.hot = HotKeys.find_among(
            self.ties.rows, *PAIR_KEYS, at_most=self.nodes.count
        )

    def _share(self, degree_col: str) -> Column:
        return col(degree_col) / (2 * self._pair_count)

    def merged(self, merges: DataFrame) -> _CommunityGraph:
        """Return the graph after applying the ``(user_id, tag)`` rows in ``merges``. Discards this graph's edges."""
        relabelled = self.nodes.rows.join(merges, "user_id", "left")
        members = relabelled.selectExpr(
            "user_id", "coalesce(tag, user_id) AS tag", "degree"
        )
        graph = _CommunityGraph(self.ties.rows, members, self.hot, self._pair_count)
        self.ties.discard()
        return graph

    def best_offers(self) -> Snapshot:
        """Return each community's best merge candidate: the larger neighbour with the highest modularity gain."""
        edges = self.ties.rows.withColumns(
            {f"share_{side}": self._share(f"degree_{side}") for side in "ab"}
        )
        candidates = edges.selectExpr(
            "IF(share_a <= share_b, user_a, user_b) AS user_id",
            "IF(share_a <= share_b, user_b, user_a) AS tag",
            "least(share_a, share_b) AS share",
            f"weight / {self._pair_count} - 2 * share_a * share_b AS gain",
        ).filter("gain > 0")
        return Snapshot(
            last_by_key(candidates, ["user_id"], ["gain", "tag"]),
            gain=expr("coalesce(sum(gain), 0D)"),
        )

    def accept(self, candidates: DataFrame) -> Snapshot:
        """Return the ``(user_id, tag)`` merges that are guaranteed to increase modularity when applied together.

        A community is either a merge source or a merge target, whichever has the higher gain. Merges into the same
        target slightly reduce each other's gain, so they are ranked by gain per degree share and accepted while the
        gain exceeds that penalty.
        """
        candidate_roles = candidates.withColumn(
            "merit", struct("gain", "user_id")
        ).select(
            explode_variants(
                ["user_id", "moves"], ["user_id", lit(True)], ["tag", lit(False)]
            ),
            "merit",
        )
        roles = candidate_roles.groupBy("user_id").agg(
            max_by("moves", "merit").alias("moves")
        )
        outgoing = candidates.join(roles.filter("moves"), "user_id", "semi")
        eligible = self.hot.join(
            outgoing,
            roles.filter("NOT moves").selectExpr("user_id AS tag"),
            "tag",
            "semi",
        )
        window = Timeline(
            ["tag"], [(col("gain") / col("share")).desc(), "user_id"], self.hot
        )
        accepted = window.running_sum(eligible, col("share"), "arrived").filter(
            "gain > 2 * share * (arrived - share)"
        )
        return Snapshot(accepted.select("user_id", "tag"))


def _merge_communities(network: Network, labels: Snapshot) -> tuple[DataFrame, float]:
    """Merge the communities in ``labels`` until convergence. Return the final labels and their modularity."""
    weighted_pairs = network.pairs.select(*PAIR_KEYS, lit(1).alias("weight"))
    members = labels.rows.join(network.degrees.filter("degree > 0"), "user_id")
    graph = _CommunityGraph(weighted_pairs, members, network.hubs, network.pair_count)
    label_map = graph.nodes.rows.selectExpr("user_id AS start", "user_id AS tag")
    while (candidates := graph.best_offers()).metrics["gain"] > MIN_MODULARITY_GAIN:
        merges = graph.accept(candidates.rows).rows
        graph = graph.merged(merges)
        remapped = salted_join(label_map, merges.toDF("tag", "merged"), "tag", "left")
        label_map = materialize(
            remapped.selectExpr("start", "coalesce(merged, tag) AS tag")
        )
        log.info("%d communities, modularity %.4f", graph.nodes.count, graph.modularity)
    relabelled = salted_join(
        labels.rows.toDF("user_id", "start"), label_map, "start", "left"
    )
    return (
        materialize(relabelled.selectExpr("user_id", "coalesce(tag, start) AS tag")),
        graph.modularity,
    )


def modularity_communities(network: Network) -> DataFrame:
    """Return high-modularity communities as ``(user_id, community_id)``, each identified by its smallest user id.

    Communities are merged in batches, and every merge increases modularity. The algorithm runs from two
    initializations and keeps the better result: the small, dense groups found by label propagation, and singleton
    communities, which cannot already be dominated by a hub's label.
    """
    if not network.pair_count:
        return network.degrees.selectExpr("user_id", "user_id AS community_id")
    results = [
        _merge_communities(network, initial)
        for initial in (
            _propagate_labels(network, LABEL_PROPAGATION_STEPS),
            _init_labels(network),
        )
    ]
    labels, _ = max(results, key=lambda result: round(result[1], 9))
    community_ids = labels.groupBy("tag").agg(F.min("user_id").alias("community_id"))
    return salted_join(labels, community_ids, "tag").select("user_id", "community_id")
