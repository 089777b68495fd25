"""Running aggregates over ordered groups, with hot keys split across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    spark_partition_id,
)

from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys

_SLICE = "_slice"


def _cumulative_window(
    keys: Sequence[str], order: Sequence[Column | str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


class Timeline:
    """A skew-aware cumulative window, partitioned by non-null ``keys`` and sorted by ``order``.

    Most groups use a plain window. Groups in ``hot_keys`` are range-partitioned into slices of about equal size. Each
    slice is aggregated independently, and its final value is carried forward into the group's later slices.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[Column | str], hot_keys: HotKeys
    ):
        self._keys = keys
        self._order = order
        self._hot = hot_keys

    def running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the group's running sum of the non-null ``value``, including the current row."""
        return self._walk(
            df,
            name,
            value,
            F.sum,
            0,
            lambda partial, carry: partial + coalesce(carry, lit(0)),
        )

    def previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the group's last non-null ``value`` before the current row."""
        return self._walk(
            df, name, value, lambda column: last(column, ignorenulls=True), -1, coalesce
        )

    def _walk(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        frame_end: int,
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        keys, order = self._keys, self._order
        running_agg = agg_fn(value).over(_cumulative_window(keys, order, frame_end))
        if not self._hot:
            return df.withColumn(name, running_agg)

        # Range boundaries are sampled, so materialize the slices to keep both reads below consistent.
        slice_keys = [*keys, _SLICE]
        partials = materialize(
            df.filter(self._hot.holds(keys))
            .repartitionByRange(*keys, *order)
            .withColumn(_SLICE, spark_partition_id())
            .select(
                "*",
                agg_fn(value)
                .over(_cumulative_window(slice_keys, order, frame_end))
                .alias(name),
                agg_fn(value)
                .over(_cumulative_window(slice_keys, order, 0))
                .alias("_through"),
                lead(lit(False), default=True)
                .over(Window.partitionBy(slice_keys).orderBy(*order))
                .alias("_is_last"),
            )
        )
        # Safe to broadcast: at most one row per shuffle partition plus one per hot key, regardless of group size.
        carry = (
            agg_fn(col("_through"))
            .over(_cumulative_window(keys, [_SLICE], -1))
            .alias("_carried")
        )
        with_carry = partials.join(
            broadcast(partials.filter("_is_last").select(*slice_keys, carry)),
            slice_keys,
        )
        hot_df = with_carry.select(
            *df.columns, combine_fn(col(name), col("_carried")).alias(name)
        )
        return (
            df.filter(~self._hot.holds(keys))
            .withColumn(name, running_agg)
            .unionByName(hot_df)
        )
