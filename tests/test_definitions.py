"""Check that every exact query matches its SQL definition."""

import pytest

from kithgraph.catalog import discover_queries
from kithgraph.definitions import has_sql_definition, load_sql_definition
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if has_sql_definition(query.package, name)
]
# Together, these queries cover every code path that only runs on skewed data.
SKEW_AWARE_QUERIES = [
    "pair_friend_lists",
    "mutual_friend_details",
    "mutual_friend_details_legacy",
    "requested_pair_distance",
    "duplicate_accounts",
    "mutual_friend_cohesion",
    "address_history",
    "shared_friends_at_add",
    "stream_add_sessions",
    "stream_returned_adds",
    "friend_circles",
    "trust_scores",
]
SKEW_CASES = [
    (
        name
        if name in SKEW_AWARE_QUERIES
        else pytest.param(name, marks=pytest.mark.exhaustive)
    )
    for name in QUERIES_WITH_SQL
]


def make_sql_comparator(session, folder):
    def check_query(name):
        query = QUERIES[name]
        assert_matches_sql(
            query.run(session, folder), load_sql_definition(query.package, name), folder
        )

    return check_query


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data(name, spark, odd_dir, side_by_side):
    side_by_side(make_sql_comparator(spark, odd_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_generated_tables(name, spark, data_dir, side_by_side):
    side_by_side(make_sql_comparator(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("name", SKEW_CASES)
def test_matches_sql_with_split_hot_keys_and_chunked_lists(
    name, strained, odd_dir, side_by_side
):
    side_by_side(make_sql_comparator(strained, odd_dir))
