"""PCA whitening of embeddings: project onto the top principal components and scale each to unit variance.

The vectors are packed once into compact, cached blocks. Each bidiagonalisation step is then a single pass over the
blocks that sends one vector to every task and gets one back. Fitting builds no covariance matrix and shuffles no
rows. There is no per-row state between steps, so losing an executor only requires repacking its blocks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    greatest,
    size,
)

from kithgraph.functions.arrays import (
    columns,
    counts_to_offsets,
    flatten_list_column,
    concat_ranges,
)
from kithgraph.llm.frames import WorkerCachedBroadcast, is_finite_vector
from kithgraph.llm.lanczos import compute_top_singular_vectors
from kithgraph.llm.row_blocks import BLOCK_SCHEMA, iter_centred_rows, pack_rows
from kithgraph.settings import apply_graph_tuning

# Partition sizing: the fewest values that justify a task's overhead, and the most that one task should hold.
_MIN_VALUES_PER_TASK = 2**23
_MAX_VALUES_PER_TASK = 2**25


class _CentredRows:
    """Mean-centred matrix of the finite vectors of the most common length, cached inside a ``with`` block.

    Entries are scaled as ``vector * 2**-exponent - centre`` so that their squares neither overflow nor underflow.
    """

    def __init__(self, vectors: DataFrame, column: str):
        spark = vectors.sparkSession
        apply_graph_tuning(spark)
        rows = vectors.select(col(column).cast("array<double>").alias("vector")).filter(
            is_finite_vector("vector")
        )
        max_abs = F.max(greatest(array_max("vector"), -array_min("vector")))
        stats = rows.groupBy(size("vector").alias("width")).agg(
            F.count("*").alias("count"), max_abs
        )
        self.width, self.count, max_abs = stats.orderBy(
            desc("count"), desc("width")
        ).first() or (0, 0, 0.0)
        self.exponent = max(math.frexp(max_abs)[1], sys.float_info.min_exp)
        self.centre = np.zeros(self.width)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pack_rows(
                    batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                )

        num_values = self.count * self.width
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_values // _MIN_VALUES_PER_TASK
        )
        blocks = rows.filter(size("vector") == self.width).mapInArrow(
            pack_batches, BLOCK_SCHEMA
        )
        self._blocks = blocks.coalesce(
            max(1, parallelism, math.ceil(num_values / _MAX_VALUES_PER_TASK))
        )

    def __enter__(self) -> _CentredRows:
        self._blocks.persist()
        # The second pass corrects the rounding error of the first, which matters when the mean is far from zero.
        for _ in range(2):
            self.centre = self.centre + self.total(lambda rows: rows.sum(axis=0)) / max(
                self.count, 1
            )
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``block_fn(rows)`` over all blocks. Spark adds the partial sums element-wise."""
        scale, centre = 2.0**-self.exponent, self.centre

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(map(block_fn, iter_centred_rows(batches, scale, centre)), 0.0)
            )
            yield pa.record_batch({"entry": np.arange(len(sums)), "sum": sums})

        totals = (
            self._blocks.mapInArrow(sum_partition, "entry bigint, sum double")
            .groupBy("entry")
            .sum("sum")
        )
        indices, sums = columns(totals.toArrow(), *totals.columns)
        return np.bincount(indices, sums)


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on ``count`` vectors, with their ``mean`` and unit-length principal ``components``.

    ``components`` has one row per component, in descending order of variance. ``deviations`` holds the standard
    deviation along each component, and ``explained`` its explained variance ratio.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def transform(
        self, vectors: DataFrame, column: str = "embedding", name: str = "whitened"
    ) -> DataFrame:
        """Add column ``name`` with one coordinate per component; null for a non-finite or wrong-length vector."""
        broadcast_model = WorkerCachedBroadcast(vectors.sparkSession, self)
        whiten = arrow_udf(
            lambda batch: broadcast_model.get().coordinates(batch), "array<double>"
        )
        return vectors.withColumn(name, whiten(col(column).cast("array<double>")))

    def coordinates(self, batch: pa.Array) -> pa.Array:
        """Whiten one Arrow batch of vectors, as described in :meth:`transform`."""
        (values, offsets), width = flatten_list_column(batch), len(self.mean)
        is_valid = (np.diff(offsets) == width) & (width > 0)
        indices = concat_ranges(offsets[:-1][is_valid], np.diff(offsets)[is_valid])
        rows = values.to_numpy(zero_copy_only=False)[indices].reshape(
            is_valid.sum(), width
        )
        is_valid[is_valid] = is_finite = np.isfinite(rows).all(axis=1)
        whitened = (rows[is_finite] - self.mean) @ self.components.T / self.deviations
        offsets = pa.array(
            counts_to_offsets(is_valid * len(self.components)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=pa.array(~is_valid)
        )


def fit_whitening(
    vectors: DataFrame, components: int = 32, column: str = "embedding"
) -> Whitening:
    """Fit the top principal components of all rows to double precision, using the population variance.

    Fitting takes at most about one pass over the cached rows per dimension, and far fewer if the top components are
    well separated. Each component is signed so that its largest-magnitude entry is positive. Components of equal
    variance form an arbitrary orthogonal basis.

    Vectors are skipped if they are null or empty, contain a null or non-finite entry, or are not of the most common
    length (ties go to the longest). Duplicate rows all count, and other columns are ignored. Zero-variance directions
    cannot be whitened and are dropped, so rank-deficient input can yield fewer ``components`` than requested, and an
    empty table yields none.
    """
    if components < 1:
        raise ValueError(f"components must be at least 1, not {components}")
    with _CentredRows(vectors, column) as matrix:
        sum_squares = matrix.total(lambda rows: np.vdot(rows, rows)).sum()

        def gram_products(direction: np.ndarray) -> tuple[np.ndarray, float]:
            def block_products(rows: np.ndarray) -> np.ndarray:
                projection = rows @ direction
                return np.append(projection @ rows, projection @ projection)

            sums = matrix.total(block_products) / sum_squares
            return sums[:-1], sums[-1]

        explained, axes = compute_top_singular_vectors(
            gram_products, matrix.width if sum_squares else 0, components
        )
    signed_axes = [axis * np.sign(max(axis, key=abs)) for axis in axes]
    return Whitening(
        count=matrix.count,
        mean=np.ldexp(matrix.centre, matrix.exponent),
        components=np.reshape(signed_axes, (len(signed_axes), matrix.width)),
        deviations=np.ldexp(
            np.sqrt(explained * sum_squares / max(matrix.count, 1)), matrix.exponent
        ),
        explained=explained,
    )


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity, or 0 without valid vectors."""
    with _CentredRows(vectors, column) as matrix:
        if not matrix.count:
            return 0.0
        covariance = np.ldexp(
            matrix.total(lambda rows: rows.T @ rows) / matrix.count, 2 * matrix.exponent
        )
    return float(np.abs(covariance - np.eye(matrix.width).ravel()).max())
