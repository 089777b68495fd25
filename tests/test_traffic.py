"""Tests on synthetic networks that jobs bound shuffled and materialized data so large inputs fit on disk."""

import re
from collections import Counter
from itertools import combinations, permutations
from math import comb

import numpy as np
import pytest

from kithgraph import settings
from kithgraph.analytics.ties import mutual_friend_cohesion
from kithgraph.estimates.similarity import similar_friend_lists
from kithgraph.graph.communities import label_communities
from kithgraph.graph.walks import influence_rank, trust_scores
from kithgraph.learning.embeddings import user_embeddings
from kithgraph.operators.legacy import legacy_mutual_friends
from kithgraph.operators.lists import count_shared, pair_friend_lists
from kithgraph.plans.scratch import materialize
from kithgraph.sources.files import exists
from kithgraph.streaming.counters import FriendCountStream
from kithgraph.streaming.reports import RequestDetailStream
from tests.brute_force import build_network_and_graph
from tests.datasets import make_df
from tests.test_growth import stored_row_counts


def create_session_with_limits(spark, limits):
    session = spark.newSession()
    for setting, value in limits.items():
        session.conf.set(setting.key, value)
    return session


def make_wheel_graph(num_spokes):
    """Return the edges of a wheel graph: a ring of users who all list hub user -1 as a friend."""
    return [
        (user, friend)
        for user in range(num_spokes)
        for friend in (-1, (user + 1) % num_spokes)
    ]


def test_lists_with_rare_ids_are_matched_without_signatures(spark):
    edges = [
        (user, 1_000 + user + offset) for user in range(200) for offset in range(6)
    ]
    with stored_row_counts() as row_counts:
        actual = similar_friend_lists(
            build_network_and_graph(spark, edges)[0]
        ).collect()
    assert sorted(actual) == [(user, user + 1, 5, 5 / 7) for user in range(199)]
    assert max(row_counts) <= len(edges)


def test_cohesion_without_hubs_does_not_materialize_triangles(spark):
    network, _ = build_network_and_graph(spark, list(permutations(range(20), 2)))
    with stored_row_counts() as row_counts:
        actual = Counter(row[2:] for row in mutual_friend_cohesion(network).collect())
    assert actual == {(18, comb(18, 2), 0, 1.0): comb(20, 2)}
    assert max(row_counts) <= comb(20, 2)


def test_request_batch_does_not_materialize_one_row_per_edge(spark, tmp_path):
    friend_lists = [
        (1, list(range(10, 110))),
        (2, [10, 11, *range(200, 300)]),
        (3, [400]),
    ]
    adjacency_df = spark.createDataFrame(
        friend_lists, "user_id bigint, friends array<bigint>"
    )
    # Synthetic profile.
    profiles_df = make_df(
        spark,
        "line_id bigint, user_id bigint, name string, state string",
        [(1, 11, "Ann", None)],
    )
    requests = [(1, 2, 1), (2, 1, 3), (3, 1, 9)]
    job = RequestDetailStream(spark, str(tmp_path), adjacency_df, profiles_df)
    with stored_row_counts() as row_counts:
        job.apply(
            make_df(
                spark, "request_id bigint, viewer_id bigint, target_id bigint", requests
            ),
            1,
        )
    assert sorted(job.result().collect()) == [
        (1, 2, 1, 2, "[Ann:null]"),
        (2, 1, 3, 0, "[]"),
        (3, 1, 9, 0, "[]"),
    ]
    assert max(row_counts) <= len(requests)


def test_friend_count_stream_stores_each_edge_once(spark, tmp_path):
    session = create_session_with_limits(spark, {settings.BUCKET_ROWS: 20})
    FriendCountStream(
        session,
        str(tmp_path),
        session.range(40).selectExpr("id AS user_id", "array(id + 1) AS friends"),
    )
    assert (
        session.read.parquet(
            f"{tmp_path}/lists/links", recursiveFileLookup=True
        ).count()
        == 40
    )


def test_pairing_with_long_list_avoids_extra_shuffle_of_short_lists(spark, capsys):
    session, num_users = spark.newSession(), 2_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    network, _ = build_network_and_graph(
        session, [*make_wheel_graph(num_users), *((-1, user) for user in range(300))]
    )
    pairs_df = materialize(
        make_df(session, "user_a bigint, user_b bigint", [(-1, 5), (5, 6)])
    )
    mutual_counts_df = count_shared(pair_friend_lists(pairs_df, network.friend_lists))
    assert sorted(mutual_counts_df.collect()) == [(-1, 5, 1), (5, 6, 1)]
    mutual_counts_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=(.+?)\)",
        capsys.readouterr().out,
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 3.5 * num_users


def test_legacy_lists_are_materialized_without_exploding(spark):
    friend_lists = [
        (user, [friend for friend in range(12) if friend != user]) for user in range(12)
    ]
    friend_lists += [
        (21, [22, 22, 23]),
        (22, [21]),
        (23, [21]),
        (24, []),
        (25, [25, 21]),
    ]
    with stored_row_counts() as row_counts:
        actual = legacy_mutual_friends(
            spark.createDataFrame(friend_lists, "user_id bigint, friends array<bigint>")
        ).collect()
    expected_clique_rows = [
        (*pair, sorted(set(range(12)) - set(pair)))
        for pair in combinations(range(12), 2)
    ]
    assert sorted(actual) == [
        *expected_clique_rows,
        (21, 22, [22, 22, 22, 23]),
        (21, 23, [22]),
        (21, 25, []),
        (25, 25, []),
    ]
    assert max(row_counts) <= len(actual)
