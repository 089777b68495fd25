"""Block partitioning for pairwise comparisons within arbitrarily large groups, with bounded task size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import HotKeys

TILE_KEYS = ["probe_block", "index_block"]


def assign_tiles(
    df: DataFrame, group_keys: Sequence[str], id_col: str, weight: Column, limit: int
) -> DataFrame:
    """Assign each group's rows to tiles, keyed by ``group_keys`` and ``TILE_KEYS``. ``df`` is scanned twice.

    The ``probes`` and ``indexed`` flags put a row on the probe side, the index side, or both. Each side is
    hash-partitioned on ``id_col`` into blocks with a total weight of about ``limit``, and a tile pairs one block from
    each side. Every probe/index pair of rows in a group therefore appears in exactly one tile. A group within the
    limit has a single tile, and a group missing either side has none. Blocks may be empty.
    """
    sides = {"probe_block": col("probes"), "index_block": col("indexed")}
    capped_weight = least(weight, lit(limit))
    num_blocks = [
        ceil(F.sum(when(side, capped_weight)) / limit).alias(f"{name}s")
        for name, side in sides.items()
    ]
    group_stats = (
        df.groupBy(*group_keys).agg(count("*").alias("rows"), *num_blocks).dropna()
    )
    stats = Snapshot(group_stats, largest=F.max("rows"))
    hot_keys = HotKeys.from_counts(
        stats.rows, group_keys, col("rows"), at_most=stats.metrics["largest"] or 0
    )
    with_stats = hot_keys.join(df, stats.rows.drop("rows"), group_keys)

    def make_tile(probe_block: Column, index_block: Column) -> Column:
        return struct(
            probe_block.alias("probe_block"), index_block.alias("index_block")
        )

    row_probe_block, row_index_block = (
        pmod(xxhash64(id_col), col(f"{name}s")) for name in TILE_KEYS
    )
    probe_tiles = transform(
        expr("sequence(0, index_blocks - 1)"),
        lambda block: make_tile(row_probe_block, block),
    )
    index_tiles = transform(
        expr("sequence(0, probe_blocks - 1)"),
        lambda block: make_tile(block, row_index_block),
    )
    single_side_tiles = when(~col("indexed"), probe_tiles).when(
        ~col("probes"), index_tiles
    )
    tiled = with_stats.select(
        "*", inline(single_side_tiles.otherwise(array_union(probe_tiles, index_tiles)))
    )
    side_flags = {
        "probes": col("probes") & (col("probe_block") == row_probe_block),
        "indexed": col("indexed") & (col("index_block") == row_index_block),
    }
    return tiled.withColumns(side_flags).select(*df.columns, *TILE_KEYS)
