"""Tests for enriching legacy mutual friend lists with names and states, using synthetic networks and profiles."""

from math import comb

from kithgraph import settings
from kithgraph.operators.legacy import legacy_friend_details
from tests.test_legacy_buckets import (
    FRIEND_LISTS_SCHEMA,
    compute_expected_mutual_friends,
    count_shuffled_rows,
    make_dirty_friend_lists,
)
from tests.test_traffic import create_session_with_limits


def get_mutual_friend_details(spark, friend_lists, profiles):
    profiles_df = spark.createDataFrame(
        profiles, "user_id bigint, name string, state string"
    )
    result_df = legacy_friend_details(
        spark.createDataFrame(friend_lists, FRIEND_LISTS_SCHEMA), profiles_df
    )
    profiles_by_user = {
        user: (user, name, state) for user, name, state in profiles if state
    }
    expected = [
        (
            a,
            b,
            [profiles_by_user[friend] for friend in ids if friend in profiles_by_user],
        )
        for a, b, ids in compute_expected_mutual_friends(friend_lists)
    ]
    assert sorted(result_df.collect()) == expected
    return result_df


def test_pages_preserve_duplicates_and_exclude_friends_without_state(spark):
    bigint_ids = [2**40, -(2**63), 2**63 - 1]
    profiles = [
        (user, f"Zoë:{user}", ["TX", "", None, " ny"][user % 4])
        for user in [*range(-7, 28), *bigint_ids]
    ]
    session = create_session_with_limits(
        spark, {settings.POPULAR_DEGREE: 30, settings.TASK_EDGES: 400}
    )
    get_mutual_friend_details(
        session, make_dirty_friend_lists(bigint_ids), [*profiles, (28, None, "TX")]
    )


def test_names_are_shuffled_per_page_not_per_element(spark, capsys):
    friend_lists = [
        (user, [friend for friend in range(40) if friend != user]) for user in range(40)
    ]
    result_df = get_mutual_friend_details(
        spark, friend_lists, [(user, f"Name {user}", "TX") for user in range(40)]
    )
    assert 0 < count_shuffled_rows(result_df, capsys) < comb(40, 2)
