"""Tests for the bucketed computation of legacy mutual friends on synthetic networks."""

import re
from collections import Counter, defaultdict
from math import comb
from random import Random

import pytest

from kithgraph import settings
from kithgraph.operators.legacy import legacy_mutual_friends
from kithgraph.operators.list_copies import RawFriendLists
from tests.test_growth import stored_row_counts
from tests.test_traffic import create_session_with_limits

FRIEND_LISTS_SCHEMA = "user_id bigint, friends array<bigint>"


def compute_expected_mutual_friends(friend_lists):
    id_counts_by_pair = defaultdict(Counter)
    for user, friends in friend_lists:
        ids = [friend for friend in friends or [] if friend is not None]
        for friend in ids:
            id_counts_by_pair[min(user, friend), max(user, friend)].update(ids)
    return sorted(
        (*pair, sorted((id_counts - Counter(set(id_counts))).elements()))
        for pair, id_counts in id_counts_by_pair.items()
    )


def make_dirty_friend_lists(extra_users=()):
    rng = Random(0)
    users = [*range(-10, 30), *extra_users]
    friend_lists = [
        (user, rng.choices(users, k=rng.randrange(9)))
        for user in users + rng.sample(users, 15)
    ]
    return [
        *friend_lists,
        *friend_lists[:5],
        (0, users),
        (1, users[::2] * 2),
        (2, None),
        (3, [None, 4, 3]),
    ]


def count_shuffled_rows(executed_df, capsys):
    executed_df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=(.+?)\)",
        capsys.readouterr().out,
    )
    return sum(map(float, counts))


@pytest.mark.parametrize(
    ("popular_degree", "further_users"),
    [(1_000, []), (14, [2**40, -(2**63), 2**63 - 1])],
    ids=["ordinary", "mixed"],
)
def test_bucketed_result_matches_per_pair_replication(
    spark, popular_degree, further_users
):
    session = create_session_with_limits(
        spark, {settings.POPULAR_DEGREE: popular_degree, settings.TASK_EDGES: 300}
    )
    friend_lists = make_dirty_friend_lists(further_users)
    assert sorted(
        legacy_mutual_friends(
            session.createDataFrame(friend_lists, FRIEND_LISTS_SCHEMA)
        ).collect()
    ) == compute_expected_mutual_friends(friend_lists)


def test_low_degree_users_do_not_materialize_or_shuffle_per_pair_rows(spark, capsys):
    friend_lists = [
        (user, [friend for friend in range(60) if friend != user]) for user in range(60)
    ]
    with stored_row_counts() as counts:
        result_df = legacy_mutual_friends(
            spark.createDataFrame(friend_lists, FRIEND_LISTS_SCHEMA)
        )
    assert sorted(result_df.collect()) == compute_expected_mutual_friends(friend_lists)
    assert 0 < sum(counts) + count_shuffled_rows(result_df, capsys) < comb(60, 2) / 5


def test_users_with_many_rows_or_high_in_degree_are_excluded_from_buckets(spark):
    friend_lists = [(user, [-1, user + 1]) for user in range(30)] + [
        (-2, [-3, -4, -5])
    ] * 7
    raw_lists = RawFriendLists(
        create_session_with_limits(
            spark, {settings.POPULAR_DEGREE: 20}
        ).createDataFrame(friend_lists, FRIEND_LISTS_SCHEMA)
    )
    assert sorted(raw_lists.popular.rows.collect()) == [(-2,), (-1,)]
