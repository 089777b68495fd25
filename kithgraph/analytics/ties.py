"""Tie-strength metrics for user pairs, based on their common neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    ln,
    posexplode,
    struct,
    try_divide,
    when,
)

from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.rows import explode_variants, union_all
from kithgraph.graph.triangles import RankedGraph
from kithgraph.maintenance.links import last_link_changes
from kithgraph.operators.adjacency import LINK_KEYS, PAIR_KEYS
from kithgraph.operators.lists import (
    count_shared,
    explode_shared,
    overlap,
    pair_friend_lists,
)
from kithgraph.operators.mutual import count_mutual_friends, two_way_lists
from kithgraph.operators.network import (
    Network,
    to_bidirectional_edges,
    join_pair_attributes,
    join_friend_attributes,
)
from kithgraph.plans.ranking import DEFAULT_K, top_k_per_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import salted_join
from kithgraph.plans.tasks import task_count

# Number of 64-bit words per page of a friend-list bitset.
_WORDS_PER_PAGE = 4
# Approximate size of a row holding a pair's shared ids, relative to an edge row.
_OVERLAP_WEIGHT = 4


def closest_friends(
    network: Network, profiles: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``(user_id, friend_id, name, mutual_count, place)`` for each user's top ``k`` friends by mutual count."""
    one_way = network.sides.filter("lists AND NOT listed").select(
        *LINK_KEYS, lit(0).alias("mutual_count")
    )
    counts = to_bidirectional_edges(
        count_shared(two_way_lists(network), "mutual_count")
    ).unionByName(one_way)
    top_friends = top_k_per_group(counts, "user_id", "mutual_count", ["friend_id"], k)
    with_names = join_friend_attributes(
        top_friends, profiles.select("user_id", "name"), network.hubs
    )
    return with_names.select(*LINK_KEYS, "name", "mutual_count", "place")


def tie_strength(network: Network) -> DataFrame:
    """Return ``(user_a, user_b, common_count, overlap, adamic_adar)`` for every pair, ignoring edge direction.

    ``overlap`` is the Jaccard similarity of the two users' neighbours, excluding each other. ``adamic_adar`` sums
    ``1 / ln(degree)`` over their common neighbours, which down-weights high-degree users.
    """
    graph = RankedGraph(network)
    apex_degrees = network.degrees.toDF("high", "high_degree")
    triangles = network.hubs.join(
        graph.triangles("low_degree", "mid_degree"), apex_degrees, "high"
    )
    neighbour_weights = triangles.select(
        explode_variants(
            [*LINK_KEYS, "degree"],
            ["low", "mid", "high_degree"],
            ["low", "high", "mid_degree"],
            ["mid", "high", "low_degree"],
        )
    ).select(*ordered_pair(*LINK_KEYS), (1 / ln("degree")).alias("weight"))
    degree_sums = graph.edges.select(
        *ordered_pair("low", "mid"), expr("low_degree + mid_degree - 2 AS other_ends")
    )
    common_count = count("weight")
    return (
        union_all([neighbour_weights, degree_sums])
        .groupBy(PAIR_KEYS)
        .agg(
            common_count.alias("common_count"),
            coalesce(
                try_divide(common_count, F.max("other_ends") - common_count), lit(0.0)
            ).alias("overlap"),
            coalesce(F.sum("weight"), lit(0.0)).alias("adamic_adar"),
        )
    )


def _compute_cohesion_single_block(
    network: Network, mutual_friends: DataFrame, common_neighbours: DataFrame
) -> DataFrame:
    """Compute cohesion counts for pairs whose host has one neighbour block, so its ego network fits in one row."""
    tagged = [
        mutual_friends.withColumn("is_guest", lit(True)),
        common_neighbours.withColumn("is_guest", lit(False)),
    ]
    partitioned = union_all(tagged).repartition(
        task_count(network.spark, 3 * network.pair_count * _OVERLAP_WEIGHT), "host"
    )
    merged = partitioned.groupBy("host", "other", "is_guest").agg(
        flatten(collect_list("ids")).alias("ids")
    )
    ego_networks = merged.groupBy("host").agg(
        expr("collect_list(struct(other, ids)) FILTER (WHERE is_guest) AS guests"),
        expr(
            "map_from_entries(collect_list(struct(other, ids)) FILTER (WHERE NOT is_guest)) AS known"
        ),
    )
    inner_degrees_sql = (
        "transform(guest.ids, id -> size(array_intersect(known[id], guest.ids)))"
    )
    pair_structs = expr(
        f"transform(guests, guest -> struct(guest.other AS guest, {inner_degrees_sql} AS knows))"
    )
    per_pair = ego_networks.select("host", inline(pair_structs))
    return per_pair.select(
        *ordered_pair("host", "guest"),
        expr("bigint(size(knows)) AS mutual_count"),
        expr(
            "aggregate(knows, 0L, (total, others) -> total + others) DIV 2 AS inner_pairs"
        ),
        expr("bigint(size(filter(knows, others -> others = 0))) AS lone_count"),
    )


def _compute_cohesion_multi_block(
    network: Network, mutual_friends: DataFrame, common_neighbours: DataFrame
) -> DataFrame:
    """Compute cohesion counts for pairs whose host has multiple neighbour blocks.

    A pair's mutual friends, and each mutual friend's neighbours, are encoded as bitsets over the host's list and split
    into fixed-width pages. A mutual friend's degree within the group is then the popcount of a bitwise AND, so the
    row count scales with the number of triangles and no row holds a list.
    """
    hubs = network.hubs
    blocks = network.neighbour_lists.with_block_count(
        network.friend_lists.blocks, "user_id", "blocks", hubs
    )
    entries = blocks.filter("blocks > 1").select(
        "user_id", "block", posexplode("friends").alias("place", "friend_id")
    )
    page_sql = (
        f"shiftleft(bigint(block), 32) + place DIV {64 * _WORDS_PER_PAGE} AS page"
    )
    bit_positions = entries.selectExpr(
        "user_id AS host", "friend_id AS member", "place", page_sql
    )

    def skew_aware_join(
        df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
    ) -> DataFrame:
        """Salt the join only if the network has hubs, since the rows per key are bounded by the host's degree."""
        return salted_join(df, lookup, on, how) if hubs else df.join(lookup, on, how)

    def build_bitsets(members: DataFrame, owner_col: str, prefix: str) -> DataFrame:
        """Aggregate ``(host, owner, member)`` rows by ``(host, owner, page)`` into ``<prefix>_<i>`` bitset words."""
        words = [
            expr(
                f"bit_or(IF(place DIV 64 % {_WORDS_PER_PAGE} = {word}, shiftleft(1L, place % 64), 0L)) AS {prefix}_{word}"
            )
            for word in range(_WORDS_PER_PAGE)
        ]
        with_positions = skew_aware_join(
            members.toDF("host", owner_col, "member"), bit_positions, ["host", "member"]
        )
        return materialize(
            with_positions.groupBy("host", owner_col, "page").agg(*words)
        )

    mutual_friends = mutual_friends.selectExpr(
        "host", "other AS guest", "explode(ids) AS friend"
    )
    ego_edges = common_neighbours.select("host", "other", explode("ids"))
    with_neighbour_bits = mutual_friends.join(
        build_bitsets(ego_edges, "friend", "known"), ["host", "friend"]
    )
    joined = skew_aware_join(
        with_neighbour_bits,
        build_bitsets(mutual_friends, "guest", "mutual"),
        ["host", "guest", "page"],
        "left",
    )
    popcount_sql = " + ".join(
        f"bit_count(known_{word} & mutual_{word})" for word in range(_WORDS_PER_PAGE)
    )
    inner_degree = expr(f"sum(coalesce({popcount_sql}, 0)) AS knows")
    per_friend = joined.groupBy(*ordered_pair("host", "guest"), "friend").agg(
        inner_degree
    )
    return per_friend.groupBy(PAIR_KEYS).agg(
        count("*").alias("mutual_count"),
        expr("sum(knows) DIV 2").alias("inner_pairs"),
        count_if(col("knows") == 0).alias("lone_count"),
    )


def mutual_friend_cohesion(network: Network) -> DataFrame:
    """For pairs with at least two mutual friends, count the edges among those friends and how many are isolated.

    The lower-degree user of a pair is its ``host`` and the other is its ``guest``. All relevant edges lie in the host's
    ego network, so counts are computed in one row per host for small neighbourhoods and with bitsets for large ones.
    """
    hubs = network.hubs
    neighbour_lists = network.neighbour_lists

    def get_shared_ids(pair_lists: DataFrame) -> DataFrame:
        return materialize(
            pair_lists.select(*PAIR_KEYS, overlap().alias("ids"))
        ).filter("size(ids) > 0")

    oriented_pairs = join_pair_attributes(
        network.two_way_pairs, network.degrees, hubs, "inner"
    ).selectExpr(
        "IF(degree_a <= degree_b, user_a, user_b) AS user_a",
        "IF(degree_a <= degree_b, user_b, user_a) AS user_b",
    )
    oriented_pairs = materialize(oriented_pairs)
    mutual_friends = get_shared_ids(
        pair_friend_lists(oriented_pairs, network.friend_lists)
    )
    common_neighbours = to_bidirectional_edges(
        get_shared_ids(
            pair_friend_lists(
                oriented_pairs.union(network.one_way_pairs), neighbour_lists
            )
        )
    )
    renamed_dfs = [
        df.toDF("host", "other", "ids") for df in (mutual_friends, common_neighbours)
    ]
    with_block_counts = [
        neighbour_lists.with_block_count(df, "host", "blocks", hubs)
        for df in renamed_dfs
    ]
    per_pair = _compute_cohesion_single_block(
        network, *(df.filter("blocks = 1").drop("blocks") for df in with_block_counts)
    )
    if not neighbour_lists.all_short:
        per_pair = per_pair.union(
            _compute_cohesion_multi_block(
                network, *(df.filter("blocks > 1") for df in with_block_counts)
            )
        )
    return per_pair.filter("mutual_count >= 2").withColumn(
        "density", expr("inner_pairs / (mutual_count * (mutual_count - 1) / 2)")
    )


def mutual_friend_summary(network: Network, demographics: DataFrame) -> DataFrame:
    """For pairs with mutual friends, return their count, the youngest, and their most common state."""
    friends = join_friend_attributes(
        explode_shared(two_way_lists(network)), demographics, network.hubs
    )
    age_sort_key = when(col("age").isNotNull(), struct("age", "friend_id"))
    per_state = friends.groupBy(*PAIR_KEYS, "state").agg(
        count("*").alias("residents"), F.min(age_sort_key).alias("youngest")
    )
    state_sort_key = when(
        col("state").isNotNull(), struct((-col("residents")).alias("rank"), "state")
    )
    return per_state.groupBy(PAIR_KEYS).agg(
        F.sum("residents").alias("mutual_count"),
        F.min("youngest")["age"].alias("min_age"),
        F.min("youngest")["friend_id"].alias("youngest_id"),
        count("state").alias("state_count"),
        F.min(state_sort_key)["state"].alias("top_state"),
    )


def top_mutual_pairs_by_state(
    network: Network, states: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``(state, place, user_a, user_b, mutual_count)`` for the top ``k`` pairs of residents in each state."""
    with_states = join_pair_attributes(
        count_mutual_friends(network), materialize(states), network.hubs, "inner"
    )
    same_state = with_states.filter("state_a = state_b").select(
        col("state_a").alias("state"), *PAIR_KEYS, "mutual_count"
    )
    return top_k_per_group(same_state, "state", "mutual_count", PAIR_KEYS, k).select(
        "state", "place", *PAIR_KEYS, "mutual_count"
    )


def mutual_count_distribution(network: Network, demographics: DataFrame) -> DataFrame:
    """Return the pair count, same-state rate and mean age gap for each mutual friend count."""
    user_attributes = materialize(demographics.select("user_id", "state", "age"))
    return (
        join_pair_attributes(
            count_mutual_friends(network), user_attributes, network.hubs
        )
        .groupBy("mutual_count")
        .agg(
            count("*").alias("pair_count"),
            avg((col("state_a") == col("state_b")).cast("int")).alias(
                "same_state_share"
            ),
            avg(F.abs(col("age_a") - col("age_b"))).alias("mean_age_gap"),
        )
    )


def unfriend_rate_by_mutual_count(network: Network, events: DataFrame) -> DataFrame:
    """For each mutual friend count, count the reciprocal pairs that later had one or both links removed."""
    removed = (
        last_link_changes(events)
        .filter("NOT present")
        .groupBy(ordered_pair(*LINK_KEYS))
        .agg(count("*").alias("cut"))
    )
    return (
        count_shared(two_way_lists(network), "mutual_count")
        .join(removed, PAIR_KEYS, "left")
        .groupBy("mutual_count")
        .agg(
            count("*").alias("pair_count"),
            count_if(col("cut") == 2).alias("ended_pairs"),
            count_if(col("cut") == 1).alias("halved_pairs"),
            (count("cut") / count("*")).alias("break_rate"),
        )
    )
