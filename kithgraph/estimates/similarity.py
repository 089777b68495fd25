"""Jaccard similarity of friend lists: the size of the intersection divided by the size of the union."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from kithgraph.analytics.lookups import PairRequests
from kithgraph.functions.arrays import (
    mix64,
    counts_to_offsets,
    owners,
    flatten_list_column,
    concat_ranges,
)
from kithgraph.functions.ids import ordered_pair
from kithgraph.operators.adjacency import PAIR_KEYS, sorted_ids
from kithgraph.operators.lists import count_shared, pair_friend_lists
from kithgraph.operators.network import Network, join_pair_attributes
from kithgraph.plans.ranking import top_k_per_group
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.skew import HotKeys, salted_join, join_both_skewed
from kithgraph.plans.timeline import Timeline

SKETCH_SIZE = 256

_MAX_SIGNATURE_WIDTH = 4
# Signature buckets with at most this many lists are compared pairwise without being split.
_SMALL_BUCKET_MAX_LISTS = 16
# If an id occurs in at most this many prefixes, pairwise comparison is cheaper than computing signatures.
_RARE_ID_MAX_LISTS = 32
# Low bits of the sort key that hold an id's hash rank. The high bits hold its row index in the batch.
_RANK_BITS = 40
# Keeps bounds such as ceil(0.6 * 5) from being pushed up by floating-point error.
_EPSILON = 1e-9


def build_friend_sketches(links: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Return ``(user_id, sketch)`` with each user's ``size`` largest friend id hashes. Shorter lists keep them all."""
    hashes = links.select("user_id", xxhash64("friend_id").alias("hash"))
    top_hashes = top_k_per_group(hashes, "user_id", "hash", [], size)
    return top_hashes.groupBy("user_id").agg(sorted_ids("hash").alias("sketch"))


def estimate_overlap(
    sketches: DataFrame, requests: DataFrame, size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate Jaccard similarity from sketches alone, returning ``(viewer_id, target_id, similarity)``.

    The largest hashes across both sketches are a uniform sample of the union of the two lists. The standard error is
    below ``0.5 / sqrt(size)``.
    """
    pair_requests = PairRequests(requests.select("viewer_id", "target_id"))
    sample = F.slice(
        sort_array(array_union("sketch_a", "sketch_b"), asc=False), 1, size
    )
    shared_hashes = array_intersect(array_intersect("sketch_a", "sketch_b"), "sample")
    sketch_pairs = join_pair_attributes(
        pair_requests.pairs, sketches, pair_requests.hot_users, "inner"
    ).withColumn("sample", sample)
    similarity = (F.size(shared_hashes) / F.size("sample")).alias("similarity")
    return pair_requests.answer(sketch_pairs.select(*PAIR_KEYS, similarity)).fillna(
        {"similarity": 0.0}
    )


def _choose_signature_shape(
    threshold: float, min_friends: int, miss_rate: float
) -> tuple[int, int]:
    """Return the signature width and band count that keep the worst-case false negative rate within ``miss_rate``."""
    width = min(
        _MAX_SIGNATURE_WIDTH,
        math.ceil(2 * threshold / (1 + threshold) * min_friends - _EPSILON),
    )

    def collision_probability(union_size: int) -> float:
        min_overlap = max(
            math.ceil(threshold * union_size - _EPSILON), 2 * min_friends - union_size
        )
        return math.comb(min_overlap, width) / math.comb(union_size, width)

    # At the threshold, collision probability rises with union size, so the worst case is among the small unions.
    min_probability = min(
        0.5, *map(collision_probability, range(min_friends, 2 * min_friends + 100))
    )
    return width, math.ceil(math.log(miss_rate) / math.log(1 - min_probability))


def _compute_minhash_signatures(
    blocks: DataFrame, width: int, num_bands: int
) -> DataFrame:
    """Return ``(user_id, size, signature)`` per list and band, hashing the list's ``width`` smallest ranks."""

    def compute_block_min_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            friends, offsets = flatten_list_column(batch["friends"])
            hashed_ids = mix64(friends.to_numpy().view(np.uint64))
            row_bits = owners(offsets) << _RANK_BITS
            rank_counts = np.minimum(np.diff(offsets), width)
            metadata = batch.select(["user_id", "size", "blocks"])
            for band in range(num_bands):
                ranks = (
                    np.sort(
                        row_bits
                        | (mix64(hashed_ids + band) >> 64 - _RANK_BITS).view(np.int64)
                    )
                    % 2**_RANK_BITS
                )
                min_ranks = pa.ListArray.from_arrays(
                    counts_to_offsets(rank_counts),
                    ranks[concat_ranges(offsets[:-1], rank_counts)],
                )
                yield metadata.append_column(
                    "band", pa.repeat(band, len(batch))
                ).append_column("ranks", min_ranks)

    schema = "user_id bigint, size bigint, blocks int, band bigint, ranks array<bigint>"
    single_block, multi_block = (
        blocks.filter(condition).mapInArrow(compute_block_min_ranks, schema)
        for condition in ("blocks = 1", "blocks > 1")
    )
    exploded = multi_block.select(
        struct("user_id", "size", "band").alias("owner"), explode("ranks").alias("rank")
    )
    global_min_ranks = top_k_per_group(
        exploded.withColumn("score", -col("rank")), "owner", "score", [], width
    )
    merged = (
        global_min_ranks.groupBy("owner")
        .agg(sorted_ids("rank").alias("ranks"))
        .select("owner.*", "ranks")
    )
    signature = xxhash64("band", "ranks").alias("signature")
    return (
        single_block.drop("blocks")
        .unionByName(merged)
        .select("user_id", "size", signature)
    )


def _build_prefix_index(
    network: Network, sizes: DataFrame, threshold: float
) -> DataFrame:
    """Build the prefix filtering index ``(user_id, size, friend_id, rest, is_early, holders)``.

    Each list is ordered by ascending id frequency, and ``rest`` counts its ids from the current one onwards. In a
    matching pair, the rarest shared id must leave enough ids in both lists to reach the threshold. It must also fall
    within the shorter list's indexing prefix, flagged by ``is_early`` (Xiao, Wang, Lin and Yu, "Efficient similarity
    joins for near duplicate detection"). Ids that meet these conditions for no pair of lists are dropped.
    """
    hubs = network.hubs
    entries = hubs.join(network.links, sizes, "user_id")
    shared_entries = hubs.join(
        entries, entries.groupBy("friend_id").count().filter("count > 1"), "friend_id"
    )
    ordered = Timeline(["user_id"], [desc("count"), "friend_id"], hubs).running_sum(
        shared_entries, lit(1), "rest"
    )
    in_index_prefix = (
        col("rest") >= 2 * threshold / (1 + threshold) * col("size") - _EPSILON
    )
    prefix_entries = ordered.filter(col("rest") >= threshold * col("size") - _EPSILON)
    prefixes = materialize(
        prefix_entries.select(
            "user_id", "size", "friend_id", "rest", in_index_prefix.alias("is_early")
        )
    )
    id_stats = prefixes.groupBy("friend_id").agg(
        expr("count(1) AS holders"), expr("bool_or(is_early) AS any_early")
    )
    return materialize(
        hubs.join(
            prefixes,
            id_stats.filter("holders > 1 AND any_early").drop("any_early"),
            "friend_id",
        )
    )


def _buckets(
    signatures: DataFrame, prefixes: DataFrame, prefix_lengths: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Bucket lists by signature, returning ``(bucket, user_id, size, rest, is_early)``.

    Popular ids can put most lists in one bucket. Splitting it by prefix id leaves only the pairs that also share a rare
    id, but pairs near-duplicates again for each of their ids. Both costs are computed and the cheaper option is used.
    """
    signature_counts = Snapshot(
        signatures.groupBy("signature").count().filter("count > 1"), most=F.max("count")
    )
    max_bucket_size = signature_counts.metrics["most"] or 0
    hot_keys = HotKeys.from_counts(
        signature_counts.rows, "signature", col("count"), at_most=max_bucket_size
    )
    members = hot_keys.join(signatures, signature_counts.rows, "signature")
    unsplit_exprs = (
        "signature AS bucket",
        "user_id",
        "size",
        "size AS rest",
        "true AS is_early",
    )
    if max_bucket_size <= _SMALL_BUCKET_MAX_LISTS:
        return members.selectExpr(*unsplit_exprs)

    def filter_below_all_pairs_cost(costs: DataFrame) -> DataFrame:
        total_costs = costs.groupBy("signature", "count").agg(
            F.sum("cost").alias("cost")
        )
        return materialize(
            total_costs.filter("cost < count * count / 2").select("signature")
        )

    large_buckets = members.filter(col("count") > _SMALL_BUCKET_MAX_LISTS).drop("size")
    split_candidates = filter_below_all_pairs_cost(
        large_buckets.join(
            prefix_lengths.selectExpr("user_id", "length AS cost"), "user_id"
        )
    )
    entries = materialize(
        hubs.join(
            prefixes,
            hot_keys.join(large_buckets, split_candidates, "signature", "semi"),
            "user_id",
        )
    )
    split_costs = entries.groupBy("signature", "count", "friend_id").agg(
        expr("count(1) * count_if(is_early) AS cost")
    )
    signatures_to_split = filter_below_all_pairs_cost(split_costs)
    split = hot_keys.join(entries, signatures_to_split, "signature", "semi")
    unsplit = hot_keys.join(
        members, signatures_to_split, "signature", "anti"
    ).selectExpr(*unsplit_exprs)
    return unsplit.union(
        split.withColumn("bucket", xxhash64("signature", "friend_id")).select(
            unsplit.columns
        )
    )


def _generate_candidate_pairs(
    network: Network,
    sizes: DataFrame,
    threshold: float,
    signature_shape: tuple[int, int],
) -> DataFrame:
    """Return ``(user_a, user_b, sizes)`` for same-bucket lists that pass the positional filter, longer list first."""
    hubs = network.hubs
    prefixes = _build_prefix_index(network, sizes, threshold)
    is_rare = col("holders") <= _RARE_ID_MAX_LISTS
    rare_entries, frequent_entries = (
        prefixes.filter(condition).drop("holders") for condition in (is_rare, ~is_rare)
    )
    prefix_lengths = frequent_entries.groupBy("user_id", "size").agg(
        count("*").alias("length")
    )
    blocks = hubs.join(
        network.friend_lists.blocks, prefix_lengths.drop("length"), "user_id"
    )
    signatures = materialize(
        _compute_minhash_signatures(
            network.friend_lists.with_block_count(blocks, "user_id", "blocks", hubs),
            *signature_shape,
        )
    )
    signature_buckets = materialize(
        _buckets(signatures, frequent_entries, prefix_lengths, hubs)
    )
    buckets = signature_buckets.unionByName(
        rare_entries.withColumnRenamed("friend_id", "bucket")
    )
    join_sides = {"a": buckets, "b": buckets.filter("is_early")}
    longer, shorter = (
        df.drop("is_early").toDF(
            "bucket", f"user_{side}", f"size_{side}", f"rest_{side}"
        )
        for side, df in join_sides.items()
    )
    pairs = join_both_skewed(longer, shorter, "bucket").filter(
        "size_b < size_a OR size_b = size_a AND user_b < user_a"
    )
    can_match = (
        least("rest_a", "rest_b")
        >= threshold / (1 + threshold) * expr("size_a + size_b") - _EPSILON
    )
    return (
        pairs.filter(can_match)
        .selectExpr(*PAIR_KEYS, "size_a + size_b AS sizes")
        .distinct()
    )


def similar_friend_lists(
    network: Network,
    threshold: float = 0.6,
    min_friends: int = 5,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Return ``(user_a, user_b, shared_count, similarity)`` for pairs with Jaccard similarity of at least ``threshold``.

    Identical lists are deduplicated first and always match. Prefix filtering drops lists that cannot match any other.
    Lists that share a rare prefix id become candidates directly. For frequent ids they must share a MinHash signature
    of up to four ids instead, and large signature buckets are split again by prefix id. Candidates are verified against
    the full lists. Only the MinHash step can miss a match, with probability at most ``miss_rate``.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and min_friends >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, miss_rate between 0 and 1, and min_friends positive"
        )
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "friend_id")) for seed in (0, 1))
    )
    lists = network.links.groupBy("user_id").agg(
        count("*").alias("size"), fingerprint.alias("content")
    )
    lists = materialize(lists.filter(col("size") >= min_friends))
    distinct_lists = materialize(
        lists.groupBy("content", "size").agg(F.min("user_id").alias("original"))
    )

    representatives = distinct_lists.selectExpr("original AS user_id", "size")
    signature_shape = _choose_signature_shape(threshold, min_friends, miss_rate)
    candidates = materialize(
        _generate_candidate_pairs(network, representatives, threshold, signature_shape)
    )
    verified = count_shared(
        pair_friend_lists(
            candidates, network.friend_lists, HotKeys.find_among(candidates, *PAIR_KEYS)
        )
    )
    scored = verified.selectExpr(
        *PAIR_KEYS,
        "shared_count",
        "shared_count / (sizes - shared_count) AS similarity",
    )

    self_matches = distinct_lists.select("original", "original", "size", lit(1.0))
    matches = scored.filter(col("similarity") >= threshold).union(self_matches)
    user_mapping = materialize(
        salted_join(lists, distinct_lists.drop("size"), "content").select(
            "original", "user_id"
        )
    )
    for side in "ab":
        matches = join_both_skewed(
            materialize(matches),
            user_mapping.toDF(f"user_{side}", f"holder_{side}"),
            f"user_{side}",
        )
    unique_pairs = matches.filter("user_a != user_b OR holder_a < holder_b")
    return unique_pairs.select(
        *ordered_pair("holder_a", "holder_b"), "shared_count", "similarity"
    )
