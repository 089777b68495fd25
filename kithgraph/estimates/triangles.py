"""Approximate triangle counting by edge sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, try_divide, xxhash64

from kithgraph.graph.triangles import RankedGraph
from kithgraph.operators.network import Network

_SAMPLING_HASH_RANGE = 2**40
_SAMPLE_GROWTH_FACTOR = 4


def estimate_triangles(
    network: Network, standard_error: float = 0.01, initial_sample_size: int = 25_000
) -> DataFrame:
    """Return one row ``(pair_count, triangles, mean_common)`` with relative standard error at most ``standard_error``.

    Each triangle is counted on the edge between its two lowest-ranked vertices, so no edge, even one between two
    hubs, has enough triangles to skew the sample. The sample starts at about ``initial_sample_size`` edges and grows
    until its estimated variance meets the target. If triangles are rare, it grows to include every edge.
    """
    graph = RankedGraph(network)
    edge_hash = pmod(xxhash64("low", "mid"), lit(_SAMPLING_HASH_RANGE))
    fraction = min(1.0, initial_sample_size / max(network.pair_count, 1))
    while True:
        per_edge_counts = graph.apexes(
            graph.edges.filter(edge_hash < fraction * _SAMPLING_HASH_RANGE)
        ).selectExpr("double(size(apexes)) AS n")
        sampled_triangles, sum_squares = per_edge_counts.selectExpr(
            "coalesce(sum(n), 0D)", "coalesce(sum(n * n), 0D)"
        ).first()
        if fraction == 1 or (
            sampled_triangles
            and math.sqrt((1 - fraction) * sum_squares)
            <= standard_error * sampled_triangles
        ):
            break
        fraction = min(1.0, fraction * _SAMPLE_GROWTH_FACTOR)
    estimate = lit(sampled_triangles / fraction)
    return network.pairs.agg(
        count("*").alias("pair_count"),
        estimate.alias("triangles"),
        try_divide(3 * estimate, count("*")).alias("mean_common"),
    )
