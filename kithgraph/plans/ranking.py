"""Global and per-group top-k selection. Rows are reduced map-side first to avoid shuffling entire groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
)

from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, salted_join
from kithgraph.plans.timeline import Timeline

DEFAULT_K = 10


def _rank_order(score: str, tie_keys: Sequence[str], k: int) -> list[Column]:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return [desc_nulls_last(score), *map(asc, tie_keys)]


def top_k(
    df: DataFrame, score: str, tie_keys: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` rows by ``score`` descending (nulls last), then ``tie_keys``, in one sorted partition."""
    return df.orderBy(_rank_order(score, tie_keys, k)).limit(k)


def ranked_top_k(
    df: DataFrame, score: str, tie_keys: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Return :func:`top_k` with a 1-based rank in ``place``. The unpartitioned window only processes ``k`` rows."""
    rank = row_number().over(Window.orderBy(_rank_order(score, tie_keys, k)))
    return top_k(df, score, tie_keys, k).withColumn("place", rank)


def top_k_per_group(
    df: DataFrame, group: str, score: str, tie_keys: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` rows per group, ordered as in :func:`top_k`, with a 1-based rank in ``place``.

    Spark rewrites the row number filter as a window group limit on both sides of the shuffle, so each task sends at
    most ``k`` rows per group. If ``k`` exceeds that rule's threshold, a salted top-k pass reduces the groups first.
    """
    order = _rank_order(score, tie_keys, k)

    def keep_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(order))
        return candidates.withColumn("place", rank).filter(col("place") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = keep_top_k(
            df,
            group,
            pmod(
                F.hash(score, *tie_keys), int(conf.get("spark.sql.shuffle.partitions"))
            ),
        )
    return keep_top_k(df, group)


def join_top_n_per_group(
    requests: DataFrame, df: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Join each row of ``requests`` to the first N rows of its group in ``df``, where N is its ``depth`` column.

    Requests are exploded to one row per rank and equi-joined on it, so the output is bounded by the sum of the depths.
    """
    ranked = Timeline([group], order, HotKeys.find(df, group)).running_sum(
        df, lit(1), "place"
    )
    exploded = materialize(requests).withColumn(
        "place", explode(sequence(lit(1).cast("bigint"), "depth"))
    )
    return salted_join(exploded, ranked, [group, "place"])


def last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by the ``order`` columns. Nulls sort first."""
    record = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(record, struct(*order)).alias("latest"))
    return latest.select(*keys, "latest.*")
