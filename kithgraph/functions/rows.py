"""Small helpers for reshaping and comparing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack, when


def explode_variants(names: Sequence[str], *variants: Sequence[Column | str]) -> Column:
    """Explode each row into one row per variant, in a single pass over the input.

    ``explode_variants(["x", "y"], ["a", "b"], ["b", "a"])`` produces the rows ``(x=a, y=b)`` and ``(x=b, y=a)``.
    """
    return stack(
        lit(len(variants)), *(value for variant in variants for value in variant)
    ).alias(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``(*keys, change_type, old, new)`` for keys that were inserted, deleted or had ``value_col`` updated."""
    before = old.select(*keys, col(value_col).alias("old"), lit(True).alias("in_old"))
    after = new.select(*keys, col(value_col).alias("new"), lit(True).alias("in_new"))
    change_type = (
        when(col("in_old").isNull(), "insert")
        .when(col("in_new").isNull(), "delete")
        .when(~col("old").eqNullSafe(col("new")), "update")
    )
    joined = before.join(after, list(keys), "full").select(
        *keys, change_type.alias("change_type"), "old", "new"
    )
    return joined.filter(col("change_type").isNotNull())
