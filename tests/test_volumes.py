"""Tests for the data volume (bytes and rows) that jobs read, write and shuffle on synthetic networks."""

from contextlib import contextmanager
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64
from kithgraph.graph.communities import modularity_communities
from kithgraph.learning.embeddings import user_embeddings
from kithgraph.operators.legacy import legacy_mutual_friends
from kithgraph.operators.lists import intersect_friend_lists, pair_friend_lists
from kithgraph.plans.scratch import Snapshot
from kithgraph.sources.stored import StoredTable
from tests.brute_force import build_network_and_graph
from tests.datasets import make_df


@contextmanager
def stored_tables():
    """Record each scratch table created in this context as (snapshot, output files, input files)."""
    tables, original_init = [], Snapshot.__init__

    def recording_init(snapshot, rows, **metrics):
        original_init(snapshot, rows, **metrics)
        tables.append(
            (snapshot, set(snapshot.rows.inputFiles()), set(rows.inputFiles()))
        )

    with patch.object(Snapshot, "__init__", recording_init):
        yield tables


def test_stored_ids_are_compactly_encoded(spark, tmp_path):
    ids_df = spark.range(200_000, numPartitions=1).select(
        pmod(xxhash64("id"), 2**24).alias("user_id")
    )
    table = StoredTable(spark, str(tmp_path), "user_id bigint")
    table.commit(0, ids_df)
    assert table.read().exceptAll(ids_df).isEmpty() and table.read().count() == 200_000
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 4.5 * 200_000
    )


def test_modularity_gain_reads_only_materialized_weighted_edges(spark):
    clique_edges = [*combinations(range(4), 2), *combinations(range(4, 8), 2)]
    with stored_tables() as tables:
        actual = dict(
            modularity_communities(
                build_network_and_graph(spark, [*clique_edges, (3, 4)])[0]
            ).collect()
        )
    assert actual == {user: user // 4 * 4 for user in range(8)}
    edge_file_sets = [
        output_files
        for table, output_files, _ in tables
        if "weight" in table.rows.columns
    ]
    gain_input_file_sets = [
        input_files for table, _, input_files in tables if "gain" in table.metrics
    ]
    assert gain_input_file_sets and all(
        input_files in edge_file_sets for input_files in gain_input_file_sets
    )


def test_legacy_pair_lists_are_aggregated_in_one_pass(spark):
    friend_lists = [(1, [2, 7]), (1, [2, 7, 8]), (1, [2, 8, 9]), (2, [1, 6, 7, 9])]
    with stored_tables() as tables:
        result_df = legacy_mutual_friends(
            spark.createDataFrame(friend_lists, "user_id bigint, friends array<bigint>")
        )
    assert result_df.filter("user_a = 1 AND user_b = 2").collect() == [
        (1, 2, [2, 2, 7, 7, 8, 9])
    ]
    assert sum("user_a" in table.rows.columns for table, _, _ in tables) == 1


def test_shuffled_lists_are_downcast_only_if_all_ids_fit_in_int32(spark, capsys):
    mutual_by_user = {
        1: [-(2**31), 2**31 - 1],
        3: [9, 2**31],
        5: [-(2**31) - 1, 9],
        7: [],
    }
    edges = [
        (user + offset, friend)
        for user, ids in mutual_by_user.items()
        for offset in (0, 1)
        for friend in ids
    ]
    pairs_df = make_df(
        spark,
        "user_a bigint, user_b bigint",
        [(user, user + 1) for user in mutual_by_user],
    )
    result_df = intersect_friend_lists(
        pair_friend_lists(
            pairs_df, build_network_and_graph(spark, edges)[0].friend_lists
        )
    )
    assert dict(result_df.drop("user_b").collect()) == mutual_by_user
    assert dict(result_df.dtypes)["mutual_friends"] == "array<bigint>"
    result_df.explain("formatted")
    assert "array<int>" in capsys.readouterr().out
