"""Brute-force reference implementations of the graph algorithms, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from kithgraph import Network
from tests.datasets import make_df


def valid_id(token: str) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", token) and -(2**63) <= int(token) < 2**63:
        return int(token)
    return None


class Graph:
    """An in-memory graph with directed (``friends``) and undirected (``neighbours``) adjacency sets per user."""

    def __init__(self, lines: list[str]):
        self.friends: dict[int, set[int]] = {}
        for line in lines:
            id_field, id_list, *_ = (line + "\t").split("\t")
            if (owner := valid_id(id_field)) is not None:
                self.friends.setdefault(owner, set()).update(
                    set(map(valid_id, id_list.split(","))) - {None, owner}
                )
        for friend in set().union(*self.friends.values()):
            self.friends.setdefault(friend, set())
        self.neighbours = {user: set(friends) for user, friends in self.friends.items()}
        for user, friends in self.friends.items():
            for friend in friends:
                self.neighbours[friend].add(user)
        self.pairs = {
            (a, b)
            for a, neighbours in self.neighbours.items()
            for b in neighbours
            if a < b
        }

    @classmethod
    def of_dataset(cls, folder: str) -> Graph:
        return cls(pq.read_table(f"{folder}/friend_lines.parquet")["line"].to_pylist())

    def mutual_friends(self) -> dict[tuple[int, int], list[int]]:
        friends = self.friends
        reciprocal = {
            (a, b) for a, b in self.pairs if a in friends[b] and b in friends[a]
        }
        return {
            (a, b): sorted(friends[a] & friends[b]) if (a, b) in reciprocal else []
            for a, b in self.pairs
        }

    def similarity(self, user_a: int, user_b: int) -> float:
        friends_a = self.friends.get(user_a, set())
        friends_b = self.friends.get(user_b, set())
        return (
            len(friends_a & friends_b) / len(friends_a | friends_b)
            if friends_a and friends_b
            else 0.0
        )

    def triangle_count(self) -> int:
        return (
            sum(len(self.neighbours[a] & self.neighbours[b]) for a, b in self.pairs)
            // 3
        )

    def shortest_chains(self, source: int) -> tuple[dict[int, int], Counter]:
        """Return the BFS distance and the number of shortest paths from ``source`` to each reachable user."""
        distances = {source: 0}
        path_counts = Counter({source: 1})
        queue = [source]
        for user in queue:
            for neighbour in self.neighbours[user]:
                if neighbour not in distances:
                    distances[neighbour] = distances[user] + 1
                    queue.append(neighbour)
                if distances[neighbour] == distances[user] + 1:
                    path_counts[neighbour] += path_counts[user]
        return distances, path_counts

    def betweenness(self) -> dict[int, float]:
        """Compute betweenness centrality with Brandes's algorithm, one BFS level at a time from every user."""
        index = {user: i for i, user in enumerate(self.neighbours)}
        src, dst = np.array(
            [
                (index[user], index[other])
                for user in index
                for other in self.neighbours[user]
            ]
        ).T
        scores = np.zeros(len(index))
        for source in range(len(index)):
            path_counts = np.zeros(len(index))
            dependency = np.zeros(len(index))
            levels = []
            path_counts[source] = 1
            frontier = path_counts.copy()
            while frontier.any():
                out_edges = np.flatnonzero((frontier > 0)[src])
                forward_edges = out_edges[path_counts[dst[out_edges]] == 0]
                levels.append((src[forward_edges], dst[forward_edges]))
                frontier = np.bincount(
                    dst[forward_edges], path_counts[src[forward_edges]], len(index)
                )
                path_counts += frontier
            for pred, succ in reversed(levels[1:]):
                dependency += np.bincount(
                    pred,
                    path_counts[pred] / path_counts[succ] * (1 + dependency[succ]),
                    len(index),
                )
            scores += dependency / 2
        return dict(zip(index, scores))

    def page_rank(self, damping: float = 0.85) -> dict[int, float]:
        index = {user: i for i, user in enumerate(self.friends)}
        transitions = np.zeros((len(index), len(index)))
        for user, friends in self.friends.items():
            transitions[[index[friend] for friend in friends or index], index[user]] = (
                1 / len(friends or index)
            )
        return dict(
            zip(
                index,
                np.linalg.solve(
                    np.eye(len(index)) - damping * transitions,
                    np.full(len(index), 1 - damping),
                ),
            )
        )

    def core_numbers(self) -> dict[int, int]:
        remaining, cores, k = (
            {user: set(neighbours) for user, neighbours in self.neighbours.items()},
            {},
            0,
        )
        while remaining:
            peeled = [
                user for user, neighbours in remaining.items() if len(neighbours) <= k
            ]
            for user in peeled:
                cores[user] = k
                for neighbour in remaining.pop(user):
                    remaining[neighbour].remove(user)
            k += not peeled
        return cores

    def backbone(self, min_support: int) -> dict[tuple[int, int], int]:
        adjacency = {
            user: set(neighbours) for user, neighbours in self.neighbours.items()
        }
        while True:
            support = {
                (a, b): len(adjacency[a] & adjacency[b])
                for a, b in self.pairs
                if b in adjacency[a]
            }
            weak_edges = [
                pair for pair, count in support.items() if count < min_support
            ]
            if not weak_edges:
                return support
            for a, b in weak_edges:
                adjacency[a].remove(b)
                adjacency[b].remove(a)

    def maximal_cliques(self, min_size: int) -> list[tuple[int, ...]]:
        maximal, cliques = [], sorted(self.pairs)
        for clique in cliques:
            candidates = set.intersection(
                *(self.neighbours[member] for member in clique)
            )
            cliques.extend(
                (*clique, candidate)
                for candidate in candidates
                if candidate > clique[-1]
            )
            if not candidates and len(clique) >= min_size:
                maximal.append(clique)
        return sorted(maximal)

    def modularity(self, community: dict[int, int]) -> tuple[float, float]:
        """Return the modularity of a community assignment and the largest gain from merging two communities."""
        edge_counts = Counter(
            frozenset((community[a], community[b])) for a, b in self.pairs
        )
        degree_share = Counter()
        for user, neighbours in self.neighbours.items():
            degree_share[community[user]] += len(neighbours) / (2 * len(self.pairs))
        score = sum(
            edge_counts[frozenset([c])] / len(self.pairs) - share**2
            for c, share in degree_share.items()
        )
        merges = combinations(degree_share, 2)
        gains = (
            edge_counts[frozenset((a, b))] / len(self.pairs)
            - 2 * degree_share[a] * degree_share[b]
            for a, b in merges
        )
        return score, max(gains, default=0.0)


def build_network_and_graph(
    spark, edges: list[tuple[int, int]]
) -> tuple[Network, Graph]:
    network = Network(make_df(spark, "user_id bigint, friend_id bigint", edges))
    return network, Graph([f"{user}\t{friend}" for user, friend in edges])
