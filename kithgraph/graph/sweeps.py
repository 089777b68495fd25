"""Refine core number estimates while the unconverged levels are too large for one task.

Each sweep sets a user's estimate to its h-index: the largest k for which k of its neighbours have an estimate of at
least k. Only the estimates are shuffled, usually one byte each, so a sweep is much cheaper than a pass that
repartitions the edges by level.

Most levels converge within a few dozen sweeps, but a single level can take hundreds. So whenever the active users,
whose estimates can still decrease, have at most half of the edges, the sweeps continue on their induced subgraph.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from kithgraph.functions.arrays import run_offsets
from kithgraph.functions.rows import union_all
from kithgraph.graph.blocks import Block, BlockGraph, StoredParcels, figure, narrowed
from kithgraph.operators.adjacency import LINK_KEYS, PAIR_KEYS
from kithgraph.operators.network import Network, join_pair_attributes
from kithgraph.plans.scratch import Snapshot

_SWEEPS_PER_SNAPSHOT = 8


def _compute_sweep_estimates(block: Block, floor: int) -> np.ndarray:
    """Return the estimates after one sweep. Only the edges of users with insufficient support are sorted.

    ``above`` counts the neighbours that converged at a higher level and therefore support any estimate. No estimate
    drops below ``floor``.
    """
    estimates = block["estimate"].copy()
    tiles = block.received("estimate")
    support = block["above"].copy()
    for tile in tiles:
        is_supporting = tile["estimate"].take(tile["senders"]) >= estimates.take(
            tile["receivers"]
        )
        np.add.at(support, tile["receivers"], is_supporting.astype(np.int64))
    needs_update = (support < estimates) & (estimates > floor)
    packed_keys = [np.empty(0, np.int64)]
    for tile in tiles:
        edges = np.flatnonzero(needs_update.take(tile["receivers"]))
        levels = tile["estimate"][tile["senders"][edges]].astype(np.uint32)
        packed_keys.append(tile["receivers"][edges].astype(np.int64) << 32 | ~levels)
    sorted_keys = np.sort(np.concatenate(packed_keys))
    offsets = run_offsets(users := sorted_keys >> 32)
    ranks = (
        block["above"][users]
        + np.arange(len(users))
        - np.repeat(offsets[:-1], np.diff(offsets))
    )
    h_index = block["above"] + np.bincount(
        users[~sorted_keys.astype(np.uint32) > ranks], minlength=block.size
    )
    estimates[needs_update] = np.maximum(h_index[needs_update], floor)
    return narrowed(estimates)


def _send_estimates(block: Block, estimates: np.ndarray) -> None:
    block.keep(estimate=estimates)
    block.send(estimate=estimates)


def _run_final_sweep(floor: int, block: Block) -> None:
    """Run a sweep and report the range of the changed estimates. It never widens, so estimates outside it are final."""
    previous = block["estimate"]
    estimates = _compute_sweep_estimates(block, floor)
    block.keep(estimate=estimates)
    if (decreased := estimates < previous).any():
        block.report(
            highest=previous[decreased].max(), lowest=estimates[decreased].min()
        )


def _read_bounds(highest: int, block: Block) -> pa.Table:
    above_counts = block["above"].copy()
    for tile in block.received("estimate"):
        np.add.at(
            above_counts,
            tile["receivers"][(tile["estimate"] > highest).take(tile["senders"])],
            1,
        )
    user_columns = {name: block[name] for name in ("user_id", "degree", "partners")}
    return pa.table(
        {
            **user_columns,
            "estimate": block["estimate"].astype(np.int64),
            "above": above_counts,
        }
    )


def _sweep_until_edges_halved(
    network: Network, users: DataFrame, floor: int, edge_limit: int
) -> tuple[Snapshot, int]:
    """Sweep until the active users have at most half of the edges or at most ``edge_limit`` edges.

    Returns the bounds and the new floor for the active users.
    """
    range_metrics = {
        "highest": F.max(figure("highest")),
        "lowest": F.min(figure("lowest")),
    }
    sweeps = [
        lambda block: _send_estimates(block, _compute_sweep_estimates(block, floor))
    ] * (_SWEEPS_PER_SNAPSHOT - 1)

    with BlockGraph(network, users=users) as graph:

        def send_current_estimates(state: Snapshot) -> DataFrame:
            return graph.visit(
                state.rows, lambda block: _send_estimates(block, block["estimate"])
            )

        state = StoredParcels(
            graph.visit(
                None, lambda block: block.keep(estimate=narrowed(block["start"]))
            )
        )
        last_metrics, schema = (
            None,
            f"{graph.id_field}, degree bigint, partners bigint, estimate bigint, above bigint",
        )
        while True:
            state = state.replace(
                graph.visit(
                    send_current_estimates(state),
                    *sweeps,
                    partial(_run_final_sweep, floor),
                ),
                **range_metrics,
            )
            if state.metrics == last_metrics:
                continue
            last_metrics = state.metrics
            lowest, highest = (
                int(last_metrics[name] or 0) for name in ("lowest", "highest")
            )
            is_active = col("estimate").between(lowest + 1, highest)
            bounds = graph.rows(
                send_current_estimates(state), partial(_read_bounds, highest), schema
            )
            edge_metrics = {
                name: F.sum(when(is_active, col(name)).otherwise(0))
                for name in ("degree", "partners")
            }
            result = Snapshot(bounds.withColumn("can_fall", is_active), **edge_metrics)
            if (result.metrics["degree"] or 0) <= edge_limit or result.metrics[
                "partners"
            ] <= network.pair_count:
                state.discard()
                return result, lowest
            result.discard()


def compute_core_upper_bounds(network: Network, edge_limit: int) -> Snapshot:
    """Return core number upper bounds ``(user_id, degree, estimate, can_fall)`` for users with a neighbour.

    Active users (``can_fall``) have at most ``edge_limit`` edges in total and are counted in the ``falls`` metric.
    All other estimates are exact.
    """
    users = network.degrees.filter("degree > 0").selectExpr(
        "*", "degree AS start", "0L AS above"
    )
    (bounds, floor), earlier_bounds = (
        _sweep_until_edges_halved(network, users, 0, edge_limit),
        [],
    )
    while (bounds.metrics["degree"] or 0) > edge_limit:
        earlier_bounds.append(bounds)
        users = bounds.rows.filter("can_fall").selectExpr(
            "user_id", "degree", "estimate AS start", "above"
        )
        active_pairs = join_pair_attributes(
            network.pairs.select(PAIR_KEYS),
            users.select("user_id"),
            network.hubs,
            "semi",
        )
        network = Network(active_pairs.toDF(*LINK_KEYS), users)
        bounds, floor = _sweep_until_edges_halved(network, users, floor, edge_limit)
    all_bounds = union_all(
        [
            bounds.rows,
            *(snapshot.rows.filter("NOT can_fall") for snapshot in earlier_bounds),
        ]
    )
    return Snapshot(all_bounds.drop("partners", "above"), falls=count_if("can_fall"))
