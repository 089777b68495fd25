"""Maximal clique enumeration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from kithgraph.functions.arrays import (
    counts_to_offsets,
    owners,
    pack_binary_rows,
    flatten_list_column,
)
from kithgraph.functions.rows import explode_variants
from kithgraph.graph.triangles import SIDE, SIDES, RankedGraph, side_supports
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys

_GROUPS_PER_BATCH = 10_000


def _encode_bitsets(places: pa.Array) -> pa.Array:
    """Encode lists of small integers as little-endian bitsets. Every list must be non-empty."""
    values, offsets = flatten_list_column(places)
    values = values.to_numpy()
    byte_offsets = counts_to_offsets(np.maximum.reduceat(values, offsets[:-1]) // 8 + 1)
    data = np.zeros(byte_offsets[-1], np.uint8)
    np.add.at(
        data,
        byte_offsets[owners(offsets)] + values // 8,
        (1 << values % 8).astype(np.uint8),
    )
    return pack_binary_rows(data, byte_offsets)


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (bitset & -bitset).bit_length() - 1
        bitset &= bitset - 1


def _find_maximal_cliques(
    adjacency: Mapping[int, int], min_vertex: int, min_size: int
) -> Iterator[int]:
    """Yield maximal cliques of ``min_size`` or more vertices, none below ``min_vertex``, by pivoting Bron-Kerbosch."""
    all_vertices = sum(1 << vertex for vertex in adjacency)
    stack = [
        (
            0,
            all_vertices >> min_vertex << min_vertex,
            all_vertices & (1 << min_vertex) - 1,
        )
    ]
    while stack:
        clique, candidates, excluded = stack.pop()
        if (clique | candidates).bit_count() < min_size:
            continue
        if not candidates | excluded:
            yield clique
        elif candidates:
            pivot_neighbours = max(
                (
                    adjacency[vertex] & candidates
                    for vertex in _iter_set_bits(candidates | excluded)
                ),
                key=int.bit_count,
            )
            for vertex in _iter_set_bits(candidates & ~pivot_neighbours):
                stack.append(
                    (
                        clique | 1 << vertex,
                        candidates & adjacency[vertex],
                        excluded & adjacency[vertex],
                    )
                )
                candidates, excluded = candidates ^ 1 << vertex, excluded | 1 << vertex


def _filter_triangles_by_support(
    graph: RankedGraph, hubs: HotKeys, min_support: int
) -> DataFrame:
    """Return the triangles whose edges each belong to at least ``min_support`` triangles."""
    triangles = materialize(graph.triangles())
    supported_edges = materialize(
        side_supports(triangles).filter(col("support") >= min_support).select(SIDE)
    )
    # Only an edge between two hubs can be a hot key, and it then joins its triangles' two highest-ranked vertices.
    hot_keys = HotKeys.find(triangles, SIDES[-1]) if hubs else hubs
    for edge_cols in SIDES:
        triangles = hot_keys.join(
            triangles, supported_edges.toDF(*edge_cols), edge_cols, "semi"
        )
    return materialize(triangles)


def _build_clique_search_tasks(network: Network, min_size: int) -> DataFrame:
    """Return one row per edge ``(low, mid)`` that may seed a clique, with its common neighbours ranked above ``low``.

    Each common neighbour has a ``place``, its index among the higher-ranked neighbours of ``low``, and an adjacency
    bitset over those indices. ``first`` is the index of ``mid``.
    """
    graph = RankedGraph(network)
    triangles = _filter_triangles_by_support(graph, network.hubs, min_size - 2)
    local_index = (
        row_number().over(Window.partitionBy("low").orderBy("mid_degree", "mid")) - 1
    )
    neighbour_indices = graph.edges.select(
        "low", col("mid").alias("other"), local_index.alias("place")
    )
    ego_edges = triangles.select(
        "low", explode_variants(["mid", "other"], ["mid", "high"], ["high", "mid"])
    )
    indexed_edges = materialize(ego_edges.join(neighbour_indices, ["low", "other"]))
    neighbours = indexed_edges.groupBy("low", col("mid").alias("other")).agg(
        collect_list("place").alias("places")
    )
    bitsets = neighbours.select(
        "low", "other", arrow_udf(_encode_bitsets, "binary")("places").alias("around")
    )
    return (
        indexed_edges.join(bitsets, ["low", "other"])
        .groupBy("low", "mid")
        .agg(collect_list(struct("other", "place", "around")).alias("common"))
        .join(neighbour_indices.toDF("low", "mid", "first"), ["low", "mid"])
        .filter(f"size(filter(common.place, place -> place > first)) >= {min_size - 2}")
    )


def close_knit_groups(network: Network, min_size: int = 5) -> DataFrame:
    """Return ``(members, group_size)`` for every maximal clique of at least ``min_size`` users.

    Edges in too few triangles are pruned. Each clique is then found from its two lowest-ranked members by searching
    their few higher-ranked common neighbours. A result may still be extendable by a lower-ranked user, but it is then
    a suffix of a clique found from another edge, and a single anti-join removes it.
    """
    if min_size < 3:
        raise ValueError(f"min_size must be at least 3, not {min_size}")

    def iter_batch_cliques(batch: pa.RecordBatch) -> Iterator[list[int]]:
        common_neighbours, offsets = flatten_list_column(batch["common"])
        user_ids, indices, bitsets = (
            field.to_pylist() for field in common_neighbours.flatten()
        )
        bitsets = [int.from_bytes(bits, "little") for bits in bitsets]
        seed_columns = (batch[name].to_pylist() for name in ("low", "mid", "first"))
        for low, mid, mid_index, (start, stop) in zip(
            *seed_columns, pairwise(offsets.tolist())
        ):
            user_by_index, adjacency = (
                dict(zip(indices[start:stop], values[start:stop]))
                for values in (user_ids, bitsets)
            )
            for clique in _find_maximal_cliques(adjacency, mid_index, min_size - 2):
                yield [low, mid, *map(user_by_index.get, _iter_set_bits(clique))]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cliques = (clique for batch in batches for clique in iter_batch_cliques(batch))
        while chunk := list(islice(cliques, _GROUPS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(chunk, pa.list_(pa.int64()))], names=["members"]
            )

    candidates = materialize(
        _build_clique_search_tasks(network, min_size).mapInArrow(
            search_partition, "members array<bigint>"
        )
    )
    size = F.size("members")
    suffixes = (
        candidates.filter(size > min_size)
        .withColumn("length", explode(sequence(lit(min_size), size - 1)))
        .select(F.slice("members", -col("length"), col("length")).alias("members"))
    )
    maximal_cliques = candidates.join(suffixes.distinct(), "members", "anti")
    return maximal_cliques.select(
        sort_array("members").alias("members"), size.alias("group_size")
    )
