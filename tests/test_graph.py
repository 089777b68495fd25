"""Compare graph algorithms and estimates with brute-force results on several network topologies."""

from itertools import combinations

import pytest

from kithgraph import Dataset
from kithgraph.estimates.similarity import similar_friend_lists
from kithgraph.estimates.triangles import estimate_triangles
from kithgraph.graph.cliques import close_knit_groups
from kithgraph.graph.communities import (
    MIN_MODULARITY_GAIN,
    label_communities,
    modularity_communities,
)
from kithgraph.graph.spreading import degrees_of_separation
from kithgraph.graph.walks import influence_rank
from tests.brute_force import Graph, build_network_and_graph


def check_influence_rank(network, graph):
    assert dict(influence_rank(network).collect()) == pytest.approx(
        graph.page_rank(), rel=0.01
    )


def check_close_knit_groups(network, graph):
    expected = [(list(members), len(members)) for members in graph.maximal_cliques(5)]
    assert expected and sorted(close_knit_groups(network).collect()) == expected


def check_communities(network, graph):
    community_by_user = dict(modularity_communities(network).collect())
    assert community_by_user.keys() == graph.neighbours.keys()
    for community_id in set(community_by_user.values()):
        members = {
            user
            for user in community_by_user
            if community_by_user[user] == community_id
        }
        assert (
            community_id == min(members)
            and members <= graph.shortest_chains(community_id)[0].keys()
        )
    modularity, best_merge_gain = graph.modularity(community_by_user)
    label_propagation_modularity, _ = graph.modularity(
        dict(label_communities(network).drop("community_size").collect())
    )
    assert modularity >= max(0.2, label_propagation_modularity)
    assert best_merge_gain <= MIN_MODULARITY_GAIN


def check_similar_friend_lists(network, graph):
    users = sorted(user for user, friends in graph.friends.items() if len(friends) >= 5)
    scored_pairs = [
        (a, b, len(graph.friends[a] & graph.friends[b]), graph.similarity(a, b))
        for a, b in combinations(users, 2)
    ]
    expected = [row for row in scored_pairs if row[3] >= 0.6]
    assert expected and sorted(similar_friend_lists(network).collect()) == expected


def check_triangle_estimate(network, graph):
    pair_count, triangle_count, mean_common_neighbours = estimate_triangles(
        network
    ).first()
    assert pair_count == len(graph.pairs)
    assert triangle_count == pytest.approx(graph.triangle_count(), rel=0.05)
    assert mean_common_neighbours == pytest.approx(3 * triangle_count / pair_count)


def test_influence_rank_converges_on_directed_cycle(spark):
    network, graph = build_network_and_graph(
        spark, [(1, 2), (2, 3), (3, 4), (4, 1), (5, 1), (6, 1), (6, 7)]
    )
    assert dict(influence_rank(network).collect()) == pytest.approx(
        graph.page_rank(), rel=0.01
    )


def test_degrees_of_separation_from_explicit_source(spark):
    network, _ = build_network_and_graph(
        spark, [(1, 3), (2, 1), (4, 3), (4, 2), (8, 9)]
    )
    expected = [
        (1, 2, 2),
        (2, 1, 4),
        (3, 1, 4),
        (4, 0, None),
        (8, None, None),
        (9, None, None),
    ]
    assert sorted(degrees_of_separation(network, source_id=4).collect()) == expected


def check_modularity(network, graph):
    modularity, best_merge_gain = graph.modularity(
        dict(modularity_communities(network).collect())
    )
    assert modularity >= 0.62
    assert best_merge_gain <= MIN_MODULARITY_GAIN


@pytest.mark.parametrize("check", [check_modularity, check_triangle_estimate])
def test_on_network_large_enough_to_trigger_sampling(
    check, spark, data_dir, side_by_side
):
    dataset_dir = f"{data_dir}/sf0.01"
    side_by_side(
        lambda check_fn: check_fn(
            Dataset(spark, dataset_dir).network, Graph.of_dataset(dataset_dir)
        )
    )
