"""Refine core number estimates locally within tasks, partitioned by level (the current estimate).

A decrease in a user's estimate only affects neighbours at the same level or slightly below. Long cascades of updates
therefore stay within a level, and a task that holds the level can run them to convergence without a shuffle. A level
with too many edges for one task is hash-partitioned into several blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, expr, least, pmod, xxhash64

from kithgraph.functions.arrays import (
    columns,
    counts_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from kithgraph.functions.rows import union_all
from kithgraph.graph.messages import Courier
from kithgraph.operators.network import Network
from kithgraph.settings import TASK_EDGES

_BLOCK_KEYS = ["estimate", "part"]


def _refine_block_estimates(block: pa.Table) -> pa.Table:
    """Lower each user's estimate k until at least k of its neighbours have an estimate of k or more.

    Each row holds either one neighbour in the same block (``mate``) or a ``count`` of neighbours outside it, whose
    ``level`` is held fixed.
    """
    block = block.sort_by("user_id")
    ids, levels, counts, initial_estimates = columns(
        block, "user_id", "level", "count", "estimate"
    )
    offsets = run_offsets(ids)
    is_local = block["mate"].is_valid().to_numpy()
    users = ids[offsets[:-1]]
    sizes = np.diff(offsets)
    estimates = initial_estimates[offsets[:-1]]
    neighbour_idx = np.searchsorted(users, block["mate"].fill_null(users[0]).to_numpy())
    active = np.arange(len(users))
    while len(active):
        rows = concat_ranges(offsets[active], sizes[active])
        starts = counts_to_offsets(sizes[active])
        user_idx = owners(starts)
        neighbour_levels = np.where(
            is_local[rows], estimates[neighbour_idx[rows]], levels[rows]
        )
        desc_order = np.lexsort((-neighbour_levels, user_idx))
        cumulative_counts = counts_to_offsets(counts[rows][desc_order])
        support = cumulative_counts[1:] - cumulative_counts[starts[user_idx]]
        h_index = np.maximum.reduceat(
            np.minimum(neighbour_levels[desc_order], support), starts[:-1]
        )
        decreased = h_index < estimates[active]
        estimates[active[decreased]] = h_index[decreased]
        active = np.unique(neighbour_idx[rows[decreased[user_idx] & is_local[rows]]])
    degrees = np.add.reduceat(counts, offsets[:-1])
    return pa.table(
        {
            "user_id": users,
            "degree": degrees,
            "estimate": estimates,
            "fell": estimates < initial_estimates[0],
        }
    )


def refine_core_estimates(
    network: Network, courier: Courier, estimates: DataFrame, *converged: DataFrame
) -> DataFrame:
    """Tighten the upper bounds ``(user_id, degree, estimate)`` within each block, flagging decreases in ``fell``.

    The ``converged`` users have exact estimates. They count as neighbours but are not assigned to a block.
    """
    num_parts = ceil(F.sum("degree") / TASK_EDGES.get(network.spark)).alias("parts")
    # Safe to broadcast: there are at most 2 * sqrt(pairs) levels.
    with_num_parts = estimates.join(
        broadcast(estimates.groupBy("estimate").agg(num_parts)), "estimate"
    )
    assignments = with_num_parts.select(
        "user_id", "estimate", pmod(xxhash64("user_id"), "parts").alias("part")
    )
    all_users = union_all(
        [
            assignments,
            *(df.selectExpr("user_id", "estimate", "-1L AS part") for df in converged),
        ]
    )
    messages = network.hubs.join(
        courier.send(all_users.toDF("user_id", "theirs", "their_part")),
        assignments,
        "user_id",
    )
    local_neighbour = expr(
        "IF(theirs = estimate AND their_part = part, sender_id, NULL) AS mate"
    )
    neighbour_counts = messages.groupBy(
        *_BLOCK_KEYS,
        "user_id",
        local_neighbour,
        least("estimate", "theirs").alias("level"),
    ).count()
    schema = "user_id bigint, degree bigint, estimate bigint, fell boolean"
    return neighbour_counts.groupBy(_BLOCK_KEYS).applyInArrow(
        _refine_block_estimates, schema
    )
