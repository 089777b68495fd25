"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    greatest,
    xxhash64,
)

from kithgraph.llm.texts import iter_batch_slices
from kithgraph.settings import apply_graph_tuning

Value = TypeVar("Value")


class WorkerCachedBroadcast(Generic[Value]):
    """A broadcast object of bounded size, deserialised once per Python worker so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._shared = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def text_udf(func: Callable[..., pa.Array], result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on batches of about 1 MB of text. Its first argument is the text."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[batch_slice] for column in arrays))
                for batch_slice in iter_batch_slices(arrays[0])
            ]
        )

    apply_graph_tuning(SparkSession.active())
    return arrow_udf(apply_in_batches, result_type)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"{base_name}_")
        if base_name in map(str.lower, df.columns)
        else base_name
    )


def is_finite_vector(name: str) -> Column:
    """Return whether a vector is non-empty and has no null, infinite or NaN elements."""
    vector = col(name).cast("array<double>")
    # The NaN check evaluates to null if the vector contains a null, as do the min and max of an empty vector.
    is_finite = ~array_contains(vector, math.nan) & (
        greatest(array_max(vector), -array_min(vector)) < math.inf
    )
    return is_finite.eqNullSafe(True)


def bounded_sample(df: DataFrame, row_count: int, size: int, key: str) -> DataFrame:
    """Sample at most ``size`` of ``row_count`` rows, selected and ordered by the hash of their unique ``key``.

    Rows are pre-filtered so that the final limit sees about twice the sample size, regardless of the number of tasks.
    """
    normalised_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalised_hash <= 2 * size / max(row_count, 1))
        .orderBy(xxhash64(key))
        .limit(size)
    )
