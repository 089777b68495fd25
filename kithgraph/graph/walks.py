"""Random-walk scores: PageRank over directed links, and trust propagation over reciprocal friendships."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from kithgraph.graph.blocks import Block, BlockGraph, StoredParcels, figure
from kithgraph.operators.network import Network, to_bidirectional_edges
from kithgraph.plans.scratch import materialize

# Number of steps chained in one query plan before the scores are checkpointed to truncate lineage.
_STEPS_PER_SNAPSHOT = 4
_TRUST_STEPS_PER_SNAPSHOT = 8
# A step costs only one addition per edge, so a block can hold several tasks' worth of edges.
_SHARES = 3
# PageRank values are sent with this many more bits than the tolerance requires (about eight decimal digits).
_GUARD_BITS = 26


def _send_shares(block: Block, trust: np.ndarray) -> None:
    block.send(share=trust / np.maximum(block["partners"], 1))


def _sum_received_shares(block: Block) -> np.ndarray:
    return block.combine("share", np.add, np.zeros(block.size))


def _init_uniform_ranks(block: Block) -> None:
    block.keep(amount=np.ones(block.size), previous=np.ones(block.size))
    block.report(friendless=np.count_nonzero(block["partners"] == 0))


def _quantize(values: np.ndarray, grain: float) -> np.ndarray:
    """Round to the nearest multiple of ``grain``, a power of two. The zeroed low bits compress away in the shuffle."""
    return np.rint(values / grain) * grain


def _send_rank_shares(block: Block, ranks: np.ndarray, grain: float) -> None:
    block.send(share=_quantize(ranks / np.maximum(block["partners"], 1), grain))


def _resume_ranks(grain: float, block: Block) -> None:
    block.keep(amount=block["amount"], previous=block["previous"])
    _send_rank_shares(block, block["amount"], grain)


def _run_pagerank_step(
    base: float,
    damping: float,
    momentum: float,
    grain: float,
    user_count: int,
    block: Block,
    last: bool = False,
) -> None:
    """Run one PageRank iteration.

    ``score`` is the plain update. The value propagated next, stored as ``amount``, extrapolates it by ``momentum``.
    The ``last`` step of a query plan reports convergence metrics instead of sending messages.
    """
    score = base + damping * _sum_received_shares(block)
    ranks = _quantize(score + momentum * (score - block["previous"]), grain)
    residuals = np.abs(score - block["amount"])
    block.keep(amount=ranks, previous=block["amount"])
    if last:
        max_error = _relative_error_bound(base, damping, user_count, score, residuals)
        block.keep(score=score)
        block.report(
            total=score.sum(),
            size=np.abs(score).sum(),
            moved=residuals.sum(),
            worst=max_error,
        )
    else:
        _send_rank_shares(block, ranks, grain)


def _relative_error_bound(
    base: float,
    damping: float,
    user_count: int,
    scores: np.ndarray,
    residuals: np.ndarray,
) -> float:
    """Return an upper bound on the relative error of any score, based on the latest residuals.

    If no residual exceeds x times the base, every relative error is at most x. A residual of x times the score itself
    leaves an error of at most x times the mean length of the walks contributing to it. The first bound suits ordinary
    users and the second suits hubs, so the error budget is split between them.
    """
    walk_length_bound = math.log(max(user_count, 1) / (1 - damping)) / -math.log(
        damping
    ) + 1 / (1 - damping)
    return np.max(residuals / (0.8 * base + 0.2 * np.abs(scores) / walk_length_bound))


def influence_rank(
    network: Network, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return PageRank as ``(user_id, score)``, normalized to a mean of 1, with each score within ``tolerance``.

    Dangling nodes (users who list no friends) distribute their score uniformly. That only changes the base score all
    users receive, and any base gives the same scores up to scale, so it is estimated once and the scores are
    normalized at the end. Momentum halves the number of iterations when most links are reciprocated, and is disabled
    as soon as it stops improving convergence.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    user_count = network.user_count
    if not user_count:
        return network.degrees.select("user_id", lit(1.0).alias("score"))
    convergence_metrics = {
        "mean": F.sum(figure("total")) / user_count,
        "moved": F.sum(figure("moved")) / F.sum(figure("size")),
        "worst": F.max(figure("worst")),
    }
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    grain = 2.0 ** (
        math.floor(math.log2(max(tolerance, math.ulp(1)) * (1 - damping))) - _GUARD_BITS
    )
    error = residual = math.inf
    with BlockGraph(network, network.links, shares=_SHARES, streamed=True) as graph:
        state = StoredParcels(
            graph.visit(None, _init_uniform_ranks),
            friendless=F.sum(figure("friendless")) / user_count,
        )
        base = 1 - damping + damping * state.metrics["friendless"]
        while error > tolerance / (1 + 2 * tolerance):
            step = partial(
                _run_pagerank_step, base, damping, momentum, grain, user_count
            )
            steps = [
                partial(_resume_ranks, grain),
                *[step] * (_STEPS_PER_SNAPSHOT - 1),
                partial(step, last=True),
            ]
            state = state.replace(
                graph.visit(state.rows.filter("name != 'score'"), *steps),
                **convergence_metrics,
            )
            if state.metrics["moved"] > residual * damping**_STEPS_PER_SNAPSHOT:
                momentum = 0.0
            residual = state.metrics["moved"]
            normalization_error = residual * damping / (1 - damping)
            error = state.metrics["worst"] + normalization_error
        mean = state.metrics["mean"]

        def read_scores(block: Block) -> pa.Table:
            return pa.table(
                {"user_id": block["user_id"], "score": block["score"] / mean}
            )

        return materialize(
            graph.rows(
                state.rows.filter("name = 'score'"),
                read_scores,
                f"{graph.id_field}, score double",
            )
        )


def _seed_trust(block: Block) -> None:
    block.keep(amount=block["seed"].astype(float))
    block.report(holders=np.count_nonzero(block["partners"]))


def _read_trust(block: Block) -> pa.Table:
    trust = block["amount"]
    degrees = block["partners"]
    scores = {
        "user_id": block["user_id"],
        "trust": trust,
        "score": trust / np.maximum(degrees, 1),
    }
    return pa.table(scores).filter(degrees > 0)


def trust_scores(network: Network, labels: DataFrame) -> DataFrame:
    """Return SybilRank ``(user_id, trust, score)`` for users with a reciprocal friendship.

    ``score`` is trust divided by the number of reciprocal friendships. Accounts labelled genuine are seeded with one
    unit each, which is propagated for ``log2(users)`` steps. That is long enough to mix among honest users but too
    short to spread far into a cluster of fake accounts (Cao et al., "Aiding the Detection of Fake Accounts in Large
    Scale Social Online Services").
    """
    seeds = (
        labels.filter("NOT is_fake").groupBy("user_id").agg(count("*").alias("seed"))
    )
    seeded_users = (
        network.degrees.select("user_id")
        .join(seeds, "user_id", "left")
        .fillna({"seed": 0})
    )
    with BlockGraph(
        network,
        to_bidirectional_edges(network.two_way_pairs),
        seeded_users,
        shares=_SHARES,
        streamed=True,
    ) as graph:
        state = StoredParcels(
            graph.visit(None, _seed_trust), holders=F.sum(figure("holders"))
        )
        steps = (int(state.metrics["holders"] or 1) - 1).bit_length()
        for completed_steps in range(0, steps, _TRUST_STEPS_PER_SNAPSHOT):
            messages = graph.visit(
                state.rows, lambda block: _send_shares(block, block["amount"])
            )
            for _ in range(min(_TRUST_STEPS_PER_SNAPSHOT, steps - completed_steps) - 1):
                messages = graph.visit(
                    messages,
                    lambda block: _send_shares(block, _sum_received_shares(block)),
                )
            state = state.replace(
                graph.visit(
                    messages,
                    lambda block: block.keep(amount=_sum_received_shares(block)),
                )
            )
        return materialize(
            graph.rows(
                state.rows, _read_trust, f"{graph.id_field}, trust double, score double"
            )
        )
