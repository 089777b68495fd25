"""Tests for the DataFrame API of the four analyses."""

from datetime import date

import pytest

import kithgraph
from tests.datasets import SMALL_FRIENDS, SMALL_PROFILES, write_text


@pytest.fixture
def export(spark, tmp_path):
    adjacency_df = kithgraph.read_adjacency(
        spark, write_text(tmp_path / "friends.txt", SMALL_FRIENDS)
    )
    return adjacency_df, kithgraph.read_profiles(
        spark, write_text(tmp_path / "profiles.txt", SMALL_PROFILES)
    )


def test_top_pairs_break_ties_by_smaller_id_without_exceeding_limit(spark):
    complete_graph_df = spark.range(1, 7).selectExpr(
        "id AS user_id", "sequence(1L, 6L) AS friends"
    )
    expected_pairs = (
        [(1, user_b) for user_b in range(2, 7)]
        + [(2, user_b) for user_b in range(3, 7)]
        + [(3, 4)]
    )
    assert kithgraph.top_mutual_pairs(complete_graph_df).collect() == [
        (*pair, 4) for pair in expected_pairs
    ]


def test_details_are_typed_structs(export):
    details = (
        kithgraph.mutual_friend_details(*export)
        .filter("user_a = 1 AND user_b = 2")
        .first()
        .details
    )
    assert [friend.asDict() for friend in details] == [
        {"friend_id": 3, "name": "Cy", "state": "OR"},
        {"friend_id": 4, "name": "Di", "state": "ID"},
    ]


def test_age_reference_date_defaults_to_today(export):
    today = date.today()
    expected_age = today.year - 1990 - ((today.month, today.day) < (12, 5))
    assert kithgraph.top_min_friend_age(*export, k=1).collect() == [
        (3, "3 Ash St,Salem,OR", expected_age)
    ]
