"""Find near-duplicate vectors by retrieving candidates with binary codes and verifying their exact cosine similarity.

A few bits of each vector's code assign it to a cell small enough for one task. The task recomputes the codes, indexes
them in Hamming tables and reranks the candidates locally, so neither codes nor candidate pairs are ever shuffled.
Partitioning on a few bits separates some similar pairs, so each vector is assigned to a cell on several routes, each
using different bits. A pair is counted only on the first route where it shares a cell. Routes are processed a few at a
time to limit the disk space used by shuffle files.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from kithgraph.functions.arrays import (
    columns,
    counts_to_offsets,
    flatten_list_column,
    slice_by_weight,
)
from kithgraph.llm.binary_codes import (
    BinaryCodeModel,
    SubstringPlan,
    IndexPairs,
    search,
)
from kithgraph.llm.frames import WorkerCachedBroadcast, bounded_sample, is_finite_vector
from kithgraph.llm.linking import UnionFind, find_component_roots
from kithgraph.plans.scratch import (
    Snapshot,
    materialize_and_clean_up,
    materialize,
    union_snapshots,
)
from kithgraph.plans.skew import HotKeys
from kithgraph.plans.tiles import TILE_KEYS, assign_tiles
from kithgraph.settings import Setting

# Maximum total vector elements on each side of a task's comparisons. Larger cells are split into tiles.
TILE_NUMBERS = Setting("spark.kithgraph.llm.tileNumbers", 2**21)

_CELL_KEYS = ["route", "cell", "width"]
_VALUES_PER_CELL = 2**20
_MIN_CELL_BITS = 3
# Number of copies of the table shuffled in each pass.
_COPIES_PER_PASS = 2
_VALUES_PER_BATCH = 2**17
_LINK_SCHEMA = "node bigint, vec_id bigint, parent bigint, links bigint"


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as float64 rows with their norms, each scaled by a power of two to avoid overflow."""
    matrix = (
        flatten_list_column(embeddings)[0]
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    return matrix, np.linalg.norm(matrix, axis=1)


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(embeddings)
    return matrix / norms[:, None]


@dataclass(frozen=True)
class VectorIndex:
    """Encodes vectors and routes them to cells. Routing and per-cell lookup each get half of the allowed miss rate."""

    model: BinaryCodeModel
    routes: SubstringPlan

    @classmethod
    def fit(
        cls, sample: pa.Array, vector_count: int, threshold: float, recall: float
    ) -> VectorIndex:
        unit_vectors = _to_unit_vectors(sample)
        cell_bits = max(
            _MIN_CELL_BITS,
            math.ceil(
                math.log2(vector_count * unit_vectors.shape[1] / _VALUES_PER_CELL)
            ),
        )
        return cls(
            BinaryCodeModel.fit(unit_vectors, threshold),
            SubstringPlan(cell_bits, 0, (1 - recall) / 2),
        )

    def cells(self, embeddings: pa.Array) -> pa.Array:
        """Return a list of cell IDs for each vector, one per route that the vector needs."""
        dims = np.diff(flatten_list_column(embeddings)[1])
        cell_lists = []
        for dim in np.unique(dims):
            codes = self.model.encode(_to_unit_vectors(embeddings.filter(dims == dim)))
            route_counts = self.routes.needed(codes)
            cells = np.column_stack(
                [
                    self.routes.substring(codes, route)
                    for route in range(route_counts.max())
                ]
            )
            assigned_cells = cells[
                np.arange(route_counts.max()) < route_counts[:, None]
            ]
            cell_lists.append(
                pa.ListArray.from_arrays(
                    counts_to_offsets(route_counts), assigned_cells.view(np.int32)
                )
            )
        return pa.concat_arrays(cell_lists).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return the link count and union-find root within this tile for each row that has at least one link."""
        tile = tile.sort_by("node")
        nodes, vec_ids, copy_counts = columns(tile, "node", "vec_id", "copies")
        vectors, norms = _to_scaled_matrix(tile["embedding"])
        codes = self.model.encode(vectors / norms[:, None])
        previous_cells = [
            self.routes.substring(codes, route)
            for route in range(tile["route"][0].as_py())
        ]

        def rerank(pairs: IndexPairs) -> IndexPairs:
            left, right = self.routes.unmatched(pairs, previous_cells)
            batches = np.array_split(
                np.arange(len(left)),
                1 + len(left) * vectors.shape[1] // _VALUES_PER_BATCH,
            )
            dot_products = np.concatenate(
                [
                    np.vecdot(vectors[left[batch]], vectors[right[batch]])
                    for batch in batches
                ]
            )
            is_linked = (
                dot_products / (norms[left] * norms[right]) >= self.model.threshold
            )
            return left[is_linked], right[is_linked]

        link_counts = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))
        probe_rows, indexed_rows = map(
            np.flatnonzero, columns(tile, "probes", "indexed")
        )
        for left, right in search(
            codes, probe_rows, indexed_rows, self.routes.miss_rate, rerank
        ):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_find.link(left, right)
        summary = pa.table(
            {
                "node": nodes,
                "vec_id": vec_ids,
                "parent": vec_ids[union_find.roots],
                "links": link_counts,
            }
        )
        return summary.filter(link_counts > 0)


def _fit_vector_index(
    distinct: Snapshot, threshold: float, recall: float, sample_size: int
) -> VectorIndex:
    """Fit the index on a sample of the vectors with the most common dimension."""
    dim, count = (
        distinct.rows.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    sample = bounded_sample(
        distinct.rows.filter(col("width") == dim), count, sample_size, "content"
    )
    return VectorIndex.fit(
        sample.select("embedding").toArrow()["embedding"],
        distinct.count,
        threshold,
        recall,
    )


def _find_similarity_links(
    routed: Snapshot, index: WorkerCachedBroadcast[VectorIndex]
) -> DataFrame:
    """Return a ``(node, vec_id, parent, links)`` row for each distinct vector and each tile in which it has links."""
    route_counts, vector_counts = zip(
        *routed.rows.groupBy(size("cells")).count().collect()
    )
    vectors_per_route = np.bincount(route_counts, vector_counts)[:0:-1].cumsum()[::-1]
    passthrough_cols = ["node", "vec_id", "copies", "embedding", "width"]
    snapshots = []
    for route_slice in slice_by_weight(
        vectors_per_route, _COPIES_PER_PASS * routed.count
    ):
        cells = posexplode(
            F.slice(
                "cells", route_slice.start + 1, route_slice.stop - route_slice.start
            )
        )
        cell_members = routed.rows.select(*passthrough_cols, cells).selectExpr(
            *passthrough_cols,
            f"pos + {route_slice.start} AS route",
            "col AS cell",
            "true AS probes",
            "true AS indexed",
        )
        tiles = assign_tiles(
            cell_members,
            _CELL_KEYS,
            "node",
            col("width"),
            TILE_NUMBERS.get(cell_members.sparkSession),
        )
        links = tiles.groupBy(*_CELL_KEYS, *TILE_KEYS).applyInArrow(
            lambda tile: index.get().links(tile), _LINK_SCHEMA
        )
        snapshots.append(Snapshot(links))
    return union_snapshots(snapshots)


def _cluster_vectors(
    vectors: DataFrame, threshold: float, recall: float, sample_size: int
) -> DataFrame:
    embedding = col("embedding")
    is_zero = (array_min(embedding) == 0) & (array_max(embedding) == 0)
    is_valid = col("vec_id").isNotNull() & is_finite_vector("embedding") & ~is_zero
    content_hash = struct(
        xxhash64(embedding).alias("high"),
        xxhash64(size(embedding), embedding).alias("low"),
    )
    hashed = vectors.select(
        col("vec_id").cast("bigint"),
        embedding,
        when(is_valid, content_hash).alias("content"),
    )
    valid_rows = hashed.filter("content IS NOT NULL")

    deduped = valid_rows.groupBy("content").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        first(embedding).alias("embedding"),
    )
    nodes = deduped.withColumns(
        {"node": monotonically_increasing_id(), "width": size(embedding)}
    )
    distinct = Snapshot(nodes, most=F.max("copies"))
    max_copies = distinct.metrics["most"] or 0
    links = vectors.sparkSession.createDataFrame([], _LINK_SCHEMA)
    if distinct.count:
        index = WorkerCachedBroadcast(
            vectors.sparkSession,
            _fit_vector_index(distinct, threshold, recall, sample_size),
        )
        cells_udf = arrow_udf(
            lambda embeddings: index.get().cells(embeddings), "array<int>"
        )
        distinct = distinct.replace(
            distinct.rows.withColumn("cells", cells_udf(embedding))
        )
        links = _find_similarity_links(distinct, index)

    link_totals = distinct.rows.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_totals = link_totals.selectExpr(
        "content", "vec_id AS parent", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    hot_keys = HotKeys.from_counts(
        distinct.rows, "content", col("copies"), at_most=max_copies
    )
    with_counts = materialize(
        hot_keys.join(valid_rows.drop("embedding"), link_totals, "content").drop(
            "content"
        )
    )

    edges = with_counts.select("vec_id", "parent").union(
        links.select("vec_id", "parent")
    )
    components = find_component_roots(edges.toDF("node", "parent")).toDF(
        "vec_id", "smallest"
    )
    clustered = with_counts.join(components, "vec_id", "left").select(
        "vec_id", "n_links", coalesce("smallest", "vec_id")
    )
    invalid_rows = hashed.filter("content IS NULL").select("vec_id", lit(0), "vec_id")
    result = clustered.union(invalid_rows).toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", expr("vec_id <=> component_id"))


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 8_192,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(vec_id, n_links, component_id, kept)`` per ``(vec_id, embedding)`` row.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. Exact duplicates
    are always linked. A pair exactly at the threshold is found with probability ``recall`` in every region of the
    space, and more similar pairs with higher probability. ``component_id`` is the smallest ID in the connected
    component, and that vector is marked ``kept``. Codes are trained on at most ``sample_size`` distinct vectors, but
    all vectors are indexed. Counting links takes time quadratic in the size of a group of non-identical
    near-duplicates, and this work is distributed across tiles.

    Vectors that are null, empty or all zeros, contain a null or non-finite element, or have a null ID are never linked.
    Neither are vectors of different dimensions. Rows that share an ID are each returned and counted, and belong to the
    same component. Extra columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and sample_size >= 16):
        raise ValueError(
            "threshold must be above 0 and at most 1, recall between 0 and 1, and sample_size at least 16"
        )
    return materialize_and_clean_up(
        vectors.sparkSession,
        lambda: _cluster_vectors(vectors, threshold, recall, sample_size),
    )
