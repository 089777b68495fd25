"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from kithgraph.cli import main
from kithgraph.dataset import REPORT_DATE
from kithgraph.definitions import load_sql_definition
from kithgraph.sources.export import LINE_SCHEMA, read_adjacency
from kithgraph.sources.logs import EVENT_SCHEMA
from kithgraph.streaming.adds import AddSessionStream
from kithgraph.streaming.commands import STREAMS
from kithgraph.streaming.reports import MutualFriendTextStream, YoungestFriendStream
from tests.datasets import arrow_table, at, make_dirty_tables, write_text

# Maps each streaming job to its input table and the last stored table it writes.
INPUT_AND_LAST_TABLE_BY_JOB = {
    "mutual-friends": ("friend_lines", "mutual"),
    "min-friend-age": ("profile_lines", "leaders"),
    "request-details": ("pair_requests", "answers"),
    "friend-counts": ("friend_events", "counters"),
    "hourly-activity": ("friend_events", "hours"),
    "trending-users": ("friend_events", "leaders"),
    "state-moves": ("profile_updates", "moves"),
    "add-sessions": ("friend_events", "sessions"),
    "returned-adds": ("friend_events", "matches"),
}


def write_input_file(input_dir, schema: str, rows: list[tuple]) -> None:
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(schema, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def inject_commit_failure(table, fail_after_commit: bool) -> None:
    """Patch the table's commit method to fail, either before or after the commit takes effect."""
    original_commit = table.commit

    def failing_commit(version, rows):
        if fail_after_commit:
            original_commit(version, rows)
        raise InterruptedError("stopped for the test")

    table.commit = failing_commit


def test_late_add_event_merges_two_sessions_and_removes_originals(spark, tmp_path):
    def ingest_and_collect_sessions(*minutes):
        write_input_file(
            tmp_path / "inbox",
            EVENT_SCHEMA,
            [(m, 1, 2 + m % 2, "add", at(minutes=m), at(days=1)) for m in minutes],
        )
        assert (
            main(
                [
                    "stream",
                    "add-sessions",
                    str(tmp_path / "inbox"),
                    str(tmp_path / "store"),
                ]
            )
            == 0
        )
        sessions_df = (
            AddSessionStream(spark, tmp_path / "store").result().orderBy("first_at")
        )
        return sessions_df.select("add_count", "target_count").collect()

    assert ingest_and_collect_sessions(0, 60, 91) == [(1, 1), (1, 1), (1, 1)]
    assert ingest_and_collect_sessions(30) == [(3, 1), (1, 1)]


def test_corrected_birth_date_increases_min_friend_age_and_updates_ranking(
    spark, tmp_path
):
    adjacency_df = read_adjacency(
        spark, write_text(tmp_path / "friends.txt", ["1\t3", "2\t4"])
    )
    job = YoungestFriendStream(spark, tmp_path / "store", adjacency_df, REPORT_DATE)

    def ingest_and_collect_ranking(*dob_updates):
        lines = [
            (line_id, "a.txt", f"{user},n,x,s,c,S,x,x,x,{dob}")
            for line_id, user, dob in dob_updates
        ]
        write_input_file(tmp_path / "inbox", LINE_SCHEMA, lines)
        job.catch_up(tmp_path / "inbox")
        return (
            job.leaders.read()
            .orderBy("place")
            .select("user_id", "min_friend_age")
            .collect()
        )

    assert ingest_and_collect_ranking((5, 3, "1/1/2015"), (6, 4, "1/1/2005")) == [
        (2, 20),
        (1, 10),
    ]
    assert ingest_and_collect_ranking(
        (7, 3, "1/1/1995"), (1, 4, "1/1/1905"), (8, 4, "unknown")
    ) == [(1, 30), (2, 20)]
    assert job.rejected.read().collect() == [(8, 4, "unknown")]


def test_stream_fails_to_start_without_static_inputs(spark, tmp_path, capsys):
    assert (
        main(
            [
                "stream",
                "friend-counts",
                str(tmp_path / "inbox"),
                str(tmp_path / "store"),
            ]
        )
        == 1
    )
    assert "needs friends_path" in capsys.readouterr().err


def test_reciprocal_edge_in_later_file_extends_existing_mutual_friend_lists(
    spark, tmp_path
):
    job = MutualFriendTextStream(spark, tmp_path / "store")
    write_text(tmp_path / "inbox" / "a.txt", ["1\t2,3", "2\t1"])
    assert sorted(job.catch_up(tmp_path / "inbox").collect()) == [
        (1, 2, []),
        (1, 3, []),
    ]
    write_text(tmp_path / "inbox" / "b.txt", ["2\t3", "3\t2,1"])
    assert sorted(job.catch_up(tmp_path / "inbox").collect()) == [
        (1, 2, [3]),
        (1, 3, [2]),
        (2, 3, [1]),
    ]


def test_store_rejects_mismatched_parameters_or_job(spark, tmp_path):
    AddSessionStream(spark, tmp_path)
    AddSessionStream(spark, tmp_path)
    with pytest.raises(ValueError, match="gap=0:30:00"):
        AddSessionStream(spark, tmp_path, gap=timedelta(minutes=5))
    with pytest.raises(ValueError, match="job=AddSessionStream"):
        MutualFriendTextStream(spark, tmp_path)
