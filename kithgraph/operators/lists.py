"""Intersect the friend lists of two users. This is the core operation behind every mutual-friend result.

Shuffling each user's list to each of their pairs is quadratic in its length, which is infeasible with even one
high-degree user. Instead, a long list (the host) is hash-partitioned by id into blocks and is not copied per pair. The
pair's other list (the guest) is split by the same hash, and each piece is joined only to the block it can overlap.
The work per pair scales with its shorter list, and a high-degree user's pairs are spread across all of that user's blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kithgraph.functions.ids import empty_id_array
from kithgraph.operators.adjacency import LINK_KEYS
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.skew import HotKeys
from kithgraph.settings import BLOCK_IDS, BROADCAST_BYTES

_LIST_COLUMNS = ("whole", "block", "friends_a", "friends_b", "shared_details")
# Estimated broadcast size of one long list's block count.
_COUNT_BYTES = 64


def _block_of(friend_id: Column, block_count: Column) -> Column:
    return pmod(xxhash64(friend_id), block_count).cast("int")


def _split_by_host_block(guests: DataFrame) -> DataFrame:
    """Split ``guest_ids`` into one row per host ``block`` that its ids hash to.

    An empty list keeps one row, with a negative block that matches nothing and varies by guest.
    """
    hashed = guests.withColumn(
        "homes", transform("guest_ids", lambda id_: _block_of(id_, col("host_blocks")))
    )
    block_numbers = when(size("homes") > 0, array_distinct("homes"))
    exploded = hashed.withColumn(
        "block",
        explode(block_numbers.otherwise(expr("array(-1 - pmod(hash(guest), 65536))"))),
    )
    return exploded.withColumn(
        "guest_ids", expr("filter(guest_ids, (id, at) -> homes[at] = block)")
    ).drop("homes")


class FriendLists:
    """Every user's friend list, split into blocks of bounded size and built from distinct ``(user_id, friend_id)`` rows.

    ``blocks`` has rows ``(user_id, block, friends)``. ``hubs`` are the users with very long lists. ``links`` is
    read twice, so it should be materialized or cheap to derive from a materialized table.

    ``enriched_links`` is a subset of ``links`` with additional friend attributes. If given, the lists contain only
    those links, and each block includes their ``details``.
    """

    def __init__(self, links: DataFrame, enriched_links: DataFrame | None = None):
        block_size = BLOCK_IDS.get(links.sparkSession)
        # Use powers of two so that each block of a longer list maps to exactly one block of a shorter list.
        block_count = F.pow(2, ceil(log2(col("count") / block_size))).cast("int")
        sizes = links.groupBy("user_id").count().filter(col("count") > block_size)
        self._note_long_lists(sizes.withColumn("block_count", block_count))

        entries = self.with_block_count(
            links if enriched_links is None else enriched_links,
            "user_id",
            "block_count",
            self.hubs,
        )
        block = _block_of(col("friend_id"), col("block_count")).alias("block")
        by_block = entries.groupBy("user_id", "block_count", block)
        if enriched_links is None:
            self.counted_blocks = materialize(
                by_block.agg(collect_list("friend_id").alias("friends"))
            )
        else:
            record = struct(
                "friend_id",
                *(name for name in enriched_links.columns if name not in LINK_KEYS),
            )
            aggregated = by_block.agg(collect_list(record).alias("details"))
            self.counted_blocks = materialize(
                aggregated.withColumn("friends", col("details.friend_id"))
            )

    def _note_long_lists(self, sizes: DataFrame) -> None:
        """Materialize ``(user_id, count, block_count)`` for the multi-block lists and derive the hubs from it."""
        self._long_lists = long_lists = Snapshot(sizes, longest=F.max("count"))
        self.all_short = not long_lists.count
        self.hubs = HotKeys.from_counts(
            long_lists.rows, "user_id", col("count"), long_lists.metrics["longest"] or 0
        )

    @property
    def blocks(self) -> DataFrame:
        """``counted_blocks`` without the ``block_count`` column."""
        return self.counted_blocks.drop("block_count")

    def with_block_count(
        self, df: DataFrame, user_col: str, name: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Add column ``name`` with the number of blocks in the list of the user in ``user_col``."""
        if self.all_short:
            return df.withColumn(name, lit(1))
        block_counts = self._long_lists.rows.selectExpr(
            f"user_id AS {user_col}", f"block_count AS {name}"
        )
        if self._long_lists.count * _COUNT_BYTES <= BROADCAST_BYTES.get(
            df.sparkSession
        ):
            return df.join(broadcast(block_counts), user_col, "left").fillna({name: 1})
        return hot_keys.join(df, block_counts, user_col, "left").fillna({name: 1})

    def attach(
        self, df: DataFrame, user_col: str, name: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Join each row to every block of the list of the user in ``user_col``, adding the block's ids as ``name``."""
        with_counts = self.with_block_count(df, user_col, "_block_count", hot_keys)
        return self.attach_counted(
            with_counts, user_col, name, hot_keys, "_block_count"
        ).drop("_block_count")

    def attach_counted(
        self,
        df: DataFrame,
        user_col: str,
        name: str,
        hot_keys: HotKeys,
        block_count_col: str,
    ) -> DataFrame:
        """Like :meth:`attach`, for rows that already have their user's block count in ``block_count_col``.

        The block number is part of the join key, so a long list's blocks are neither collected in one task nor replicated
        to more salts than the matching rows justify. A user without a list produces one row with an empty array.
        """
        join_keys = [user_col, "_block"]
        exploded = df.withColumn(
            "_block", expr(f"explode(sequence(0, {block_count_col} - 1))")
        )
        blocks = self.blocks.select("user_id", "block", "friends").toDF(
            *join_keys, name
        )
        hot_blocks = HotKeys.find(exploded, join_keys) if hot_keys else hot_keys
        return (
            hot_blocks.join(exploded, blocks, join_keys, "left")
            .withColumn(name, coalesce(name, empty_id_array()))
            .drop("_block")
        )


class StoredLists(FriendLists):
    """Friend lists loaded from previously stored ``counted_blocks``. Each list must include all of its blocks."""

    SCHEMA = "user_id bigint, block_count int, block int, friends array<bigint>"

    def __init__(self, counted_blocks: DataFrame):
        self.counted_blocks = materialize(counted_blocks)
        long_lists = self.counted_blocks.filter("block_count > 1").groupBy(
            "user_id", "block_count"
        )
        self._note_long_lists(long_lists.agg(F.sum(size("friends")).alias("count")))


def pair_friend_lists(
    pairs: DataFrame, lists: FriendLists, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join the lists of ``user_a`` and ``user_b`` to each pair, adding ``whole``, ``block``, ``friends_a``, ``friends_b``.

    Two short lists produce a single row with ``whole`` set. A long list produces one row per block in which the other
    list has an id; the remaining blocks cannot overlap and are skipped. The rows of ``pairs`` must be distinct; each
    produces at least one row and keeps its columns. Lists with details also add ``shared_details``.
    ``hot_keys`` identifies the users that occur in very many pairs, and defaults to the hubs.
    """
    hot_keys = lists.hubs if hot_keys is None else hot_keys
    with_counts = lists.with_block_count(
        lists.with_block_count(pairs, "user_a", "blocks_a", hot_keys),
        "user_b",
        "blocks_b",
        hot_keys,
    )
    routed = with_counts.selectExpr(
        *pairs.columns,
        "IF(blocks_a <= blocks_b, user_a, user_b) AS guest",
        "IF(blocks_a <= blocks_b, user_b, user_a) AS host",
        "least(blocks_a, blocks_b) AS guest_blocks",
        "greatest(blocks_a, blocks_b) AS host_blocks",
    )
    host_renames = {"user_id": "host", "friends": "host_ids", "details": "host_details"}
    hosts = lists.counted_blocks.withColumnsRenamed(host_renames)
    short_hosts, long_hosts = (
        hosts.filter(f"block_count {condition}").drop("block_count")
        for condition in ("= 1", "> 1")
    )

    def select_list_columns(joined: DataFrame, is_whole: bool) -> DataFrame:
        guest_ids = "coalesce(guest_ids, array())"
        host_ids = "coalesce(host_ids, array())"
        exprs = [
            f"{is_whole} AS whole",
            "greatest(block, 0) AS block",
            f"IF(host = user_a, {host_ids}, {guest_ids}) AS friends_a",
            f"IF(host = user_a, {guest_ids}, {host_ids}) AS friends_b",
        ]
        if "host_details" in joined.columns:
            record_expr = "host_details[int(array_position(host_ids, id)) - 1]"
            exprs.append(
                f"transform(array_intersect({guest_ids}, {host_ids}), id -> {record_expr}) AS shared_details"
            )
        return joined.selectExpr(*pairs.columns, *exprs)

    # If both lists are short, user_a's is shuffled once per pair, so downcast its ids to 32 bits when they all fit.
    short_guests = short_hosts.selectExpr("host AS user_a", "host_ids AS guest_ids")
    fits_int32 = (
        f"array_min(guest_ids) >= {-(2**31)} AND array_max(guest_ids) < {2**31}"
    )
    with_guest_ids = hot_keys.join(
        routed.filter("host_blocks = 1").select(pairs.columns),
        short_guests,
        "user_a",
        "left",
    ).selectExpr(
        *pairs.columns,
        f"IF({fits_int32}, CAST(guest_ids AS array<int>), NULL) AS narrow_ids",
        f"IF({fits_int32}, NULL, guest_ids) AS wide_ids",
    )
    joined = hot_keys.join(
        with_guest_ids,
        short_hosts.withColumnRenamed("host", "user_b"),
        "user_b",
        "left",
    )
    role_cols = {"host": col("user_b"), "guest_ids": coalesce("wide_ids", "narrow_ids")}
    short_pairs = select_list_columns(joined.withColumns(role_cols), True)
    if lists.all_short:
        return short_pairs

    guests = lists.attach_counted(
        routed.filter("host_blocks > 1"), "guest", "guest_ids", hot_keys, "guest_blocks"
    )
    guest_pieces = _split_by_host_block(guests)
    # A block is a hot key when its host is in far more pairs than it has blocks, or when most guests list the same id.
    hot_blocks = HotKeys.find(guest_pieces, ["host", "block"]) if hot_keys else hot_keys
    return short_pairs.union(
        select_list_columns(
            hot_blocks.join(guest_pieces, long_hosts, ["host", "block"], "left"), False
        )
    )


def _pair_columns(pair_lists: DataFrame) -> list[str]:
    return [name for name in pair_lists.columns if name not in _LIST_COLUMNS]


def _aggregate_per_pair(
    pair_lists: DataFrame, value: Column, agg_func: Callable[[str], Column], name: str
) -> DataFrame:
    """Return one ``value`` per pair. Only pairs joined block by block are shuffled again and merged with ``agg_func``."""
    keys = _pair_columns(pair_lists)
    complete, partials = (
        pair_lists.filter(condition).select(*keys, value.alias(name))
        for condition in ("whole", "NOT whole")
    )
    return complete.union(partials.groupBy(keys).agg(agg_func(name)))


def _sorted_list_per_pair(pair_lists: DataFrame, items: Column, name: str) -> DataFrame:
    aggregated = _aggregate_per_pair(
        pair_lists, items, lambda col_name: flatten(collect_list(col_name)), name
    )
    return aggregated.withColumn(name, sort_array(name))


def overlap() -> Column:
    """Return the intersection of the two lists in a row of :func:`pair_friend_lists`."""
    return array_intersect("friends_a", "friends_b")


def intersect_friend_lists(
    pair_lists: DataFrame, name: str = "mutual_friends"
) -> DataFrame:
    """Return one row per pair with the ids common to both lists, sorted ascending."""
    return _sorted_list_per_pair(pair_lists, overlap(), name)


def intersect_details(pair_lists: DataFrame) -> DataFrame:
    """Return one row per pair with the ``details`` of the ids common to both lists, sorted by id."""
    return _sorted_list_per_pair(pair_lists, col("shared_details"), "details")


def count_shared(pair_lists: DataFrame, name: str = "shared_count") -> DataFrame:
    """Return one row per pair with the number of ids common to both lists, without collecting the ids."""
    return _aggregate_per_pair(pair_lists, size(overlap()).cast("bigint"), F.sum, name)


def explode_shared(pair_lists: DataFrame) -> DataFrame:
    """Return one row per pair and ``friend_id`` common to both lists."""
    return pair_lists.select(
        *_pair_columns(pair_lists), explode(overlap()).alias("friend_id")
    )
