"""End-to-end tests for report jobs with text input and output, run through the CLI where possible."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from kithgraph import read_profiles
from kithgraph.cli import main
from kithgraph.jobs import loading, queries, reports
from kithgraph.operators.profiles import latest_profiles
from kithgraph.sources.export import read_numbered_lines
from kithgraph.sources.files import IncompleteOutputError, publish
from tests.datasets import SMALL_FRIENDS, SMALL_PROFILES, write_dataset, write_text

AS_OF_DATE = date(2025, 6, 15)
EXPECTED_MUTUAL_LINES = ["1,2\t3,4", "1,3\t2", "1,4\t2", "2,10\t", "2,3\t1", "2,4\t1"]
EXPECTED_RANKED_USERS = [
    "3\t3 Ash St,Salem,OR,34",
    "4\t4 Fir St,Boise,ID,34",
    "10\t10 Bay St,Tampa,FL,34",
    "1\t1 Oak St,Austin,TX,25",
    "2\t2 Elm St,Reno,NV,21",
]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def friends(tmp_path):
    return write_text(tmp_path / "friends.txt", SMALL_FRIENDS)


@pytest.fixture
def profiles(tmp_path):
    return write_text(tmp_path / "profiles.txt", SMALL_PROFILES)


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_part_files(folder: Path) -> list[list[str]]:
    return [
        part.read_text(encoding="utf-8").split("\n")[:-1]
        for part in sorted(folder.glob("part-*"))
    ]


def read_sorted_lines(folder: Path) -> list[str]:
    return sorted(line for lines in read_part_files(folder) for line in lines)


def test_top_mutual_pairs_keeps_intermediate_report(friends, tmp_path):
    assert run("top-mutual-pairs", friends, tmp_path / "top", tmp_path / "all") == 0
    assert read_sorted_lines(tmp_path / "all") == EXPECTED_MUTUAL_LINES
    assert read_part_files(tmp_path / "top") == [
        ["1,2\t2", "1,3\t1", "1,4\t1", "2,3\t1", "2,4\t1", "2,10\t0"]
    ]

    assert (
        run("rank-pair-report", tmp_path / "all", tmp_path / "legacy", "--legacy") == 0
    )
    assert read_part_files(tmp_path / "legacy")[0][-1] == "2,10\t1"
    assert run("rank-pair-report", tmp_path / "all", tmp_path / "two", "--k", 2) == 0
    assert read_part_files(tmp_path / "two") == [["1,2\t2", "1,3\t1"]]


def test_each_part_file_is_sorted_lexicographically_by_key(strained, odd_dir, tmp_path):
    reports.run_mutual_friends(
        strained, f"{odd_dir}/friend_lines.parquet", tmp_path / "out"
    )
    keys_per_file = [
        [line.split("\t")[0] for line in lines]
        for lines in read_part_files(tmp_path / "out")
    ]
    assert sum(map(len, keys_per_file)) > 200
    assert all(keys == sorted(keys) for keys in keys_per_file)


def test_mutual_friend_details_use_profile_from_later_file(friends, tmp_path):
    write_text(
        tmp_path / "people" / "b.txt",
        ["3,Cyd,x,3 Ash St,Salem,,x,x,x,unknown", "4,Short"],
    )
    write_text(tmp_path / "people" / "a.txt", SMALL_PROFILES[1:])
    assert (
        run("mutual-friend-details", friends, tmp_path / "people", tmp_path / "out")
        == 0
    )
    expected = [
        "1,2\t[Cyd:,Short:null]",
        "1,3\t[Bo:NV]",
        "1,4\t[Bo:NV]",
        "2,10\t[]",
        "2,3\t[]",
        "2,4\t[]",
    ]
    assert read_sorted_lines(tmp_path / "out") == expected


def test_latest_profiles_keep_last_line_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    write_text(
        tmp_path / "a.txt", [f"{number % 7},first{number}" for number in range(30)]
    )
    write_text(
        tmp_path / "b.txt", [f"{number % 5},second{number}" for number in range(300)]
    )
    names = dict(latest_profiles(read_profiles(session, tmp_path), "name").collect())
    assert names == {user: f"second{295 + user}" for user in range(5)} | {
        5: "first26",
        6: "first27",
    }


@pytest.mark.parametrize(("options", "oldest"), [([], "34"), (["--legacy"], "35")])
def test_top_min_friend_age(friends, profiles, tmp_path, options, oldest):
    paths = [friends, profiles, tmp_path / "all", tmp_path / "top"]
    assert run("top-min-friend-age", *paths, "--as-of", AS_OF_DATE, *options) == 0
    expected = [line.replace("34", oldest) for line in EXPECTED_RANKED_USERS]
    assert read_part_files(tmp_path / "top") == [expected]
    assert read_sorted_lines(tmp_path / "all") == sorted(
        ":".join(line.rsplit(",", 1)) for line in expected
    )


@pytest.mark.parametrize(
    ("legacy", "ranked"),
    [
        (False, ["99\tnull,45", "1\tUnit:B,Austin,TX,null"]),
        (True, ["1\tUnit:B,Austin,TX,2147483647", "99\tnull,45"]),
    ],
)
def test_invalid_birth_dates_are_reported_and_yield_unknown_age(
    spark, tmp_path, caplog, legacy, ranked
):
    friends_path = write_text(tmp_path / "friends.txt", ["1\t99", "99\t1"])
    # Synthetic profiles: one address contains the report delimiter, and one birth date is invalid.
    profile_lines = [
        "1,Ann,x,Unit:B,Austin,TX,x,x,x,3/10/1980",
        "99,Gus,x,9 Elm St,Reno,NV,x,x,x,unknown",
    ]
    paths = [
        friends_path,
        write_text(tmp_path / "profiles.txt", profile_lines),
        tmp_path / "all",
        tmp_path / "top",
    ]
    with caplog.at_level(logging.WARNING):
        reports.run_top_min_friend_age(
            spark, *paths, as_of=AS_OF_DATE, legacy=legacy, rejects_dir=tmp_path / "bad"
        )
    assert read_part_files(tmp_path / "top") == [ranked]
    assert "skipped 1 profile lines" in caplog.text
    assert spark.read.parquet(str(tmp_path / "bad")).select(
        "user_id", "dob_raw"
    ).collect() == [(99, "unknown")]


LEGACY_CASES = {
    "clean": (SMALL_FRIENDS, EXPECTED_MUTUAL_LINES),
    "one-way link": (["1\t2,3", "2\t3", "3\t1,2"], ["1,2\t", "1,3\t2", "2,3\t"]),
    "repeated id": (["1\t2,2,3", "2\t1", "3\t1"], ["1,2\t2,2,2,3", "1,3\t2"]),
    "repeated line": (["1\t2,3", "1\t2,3", "2\t1", "3\t1"], ["1,2\t2,3", "1,3\t2,3"]),
    "self-link": (["1\t1,2", "2\t1"], ["1,1\t", "1,2\t1"]),
}


@pytest.mark.parametrize("case", LEGACY_CASES)
def test_legacy_mutual_friends(case, spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("legacy")

    def check_case(name):
        lines, expected = LEGACY_CASES[name]
        reports.run_mutual_friends(
            spark,
            write_text(base_dir / f"{name}.txt", lines),
            base_dir / name,
            legacy=True,
        )
        assert read_sorted_lines(base_dir / name) == expected

    side_by_side(check_case)


def test_report_reconciliation_ignores_list_order(spark, tmp_path):
    for name, lines in {
        "old": ["1,2\t4,3", "1,1\t", "1,3\t2,2"],
        "new": ["1,3\t2", "1,2\t3,4", "5,6\t"],
    }.items():
        write_text(tmp_path / name / "part-r-00000", lines)
        (tmp_path / name / "_SUCCESS").touch()
    changes_df = reports.reconcile_pair_reports(
        spark, tmp_path / "old", tmp_path / "new", tmp_path / "out"
    )
    expected = [
        (1, 1, "delete", [], None),
        (1, 3, "update", [2, 2], [2]),
        (5, 6, "insert", None, []),
    ]
    assert sorted(changes_df.collect()) == expected


@pytest.mark.parametrize("taken", ["top", "all"])
def test_fails_fast_if_output_dir_exists(friends, tmp_path, taken):
    write_text(tmp_path / taken / "notes.txt", ["keep me"])
    assert run("top-mutual-pairs", friends, tmp_path / "top", tmp_path / "all") == 1
    assert sorted(path.name for path in tmp_path.rglob("*")) == sorted(
        ["friends.txt", taken, "notes.txt"]
    )


def test_rejects_missing_arguments(spark, friends):
    with pytest.raises(SystemExit) as exc_info:
        run("mutual-friends", friends)
    assert exc_info.value.code == 2
    with pytest.raises(ValueError, match="missing"):
        reports.run_mutual_friends(spark, friends, "")


def test_no_ranking_is_written_if_first_stage_fails(tmp_path):
    assert (
        run(
            "top-mutual-pairs",
            tmp_path / "absent.txt",
            tmp_path / "top",
            tmp_path / "all",
        )
        == 1
    )
    assert (
        run(
            "top-mutual-pairs",
            tmp_path / "absent.parquet",
            tmp_path / "top",
            tmp_path / "all",
        )
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 99, "line").otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish(failing_df, tmp_path / "out", "text")
    assert not (tmp_path / "out").exists()


def test_resume_reuses_complete_report_and_rejects_incomplete_report(spark, tmp_path):
    write_text(tmp_path / "all" / "part-00000.txt", ["7,8\t1,2,3", "7,9\t"])
    paths = [tmp_path / "no-longer-needed.txt", tmp_path / "top", tmp_path / "all"]
    with pytest.raises(IncompleteOutputError):
        reports.run_top_mutual_pairs(spark, *paths, resume=True)
    with pytest.raises(IncompleteOutputError):
        reports.count_reported_friends(spark, tmp_path / "all")
    (tmp_path / "all" / "_SUCCESS").touch()
    assert reports.run_top_mutual_pairs(spark, *paths, resume=True).collect() == [
        (7, 8, 3),
        (7, 9, 0),
    ]


def test_resume_rejects_changed_parameters(spark, friends, profiles, tmp_path):
    def run_ranking(output_name, **kwargs):
        paths = [friends, profiles, tmp_path / "all", tmp_path / output_name]
        return reports.run_top_min_friend_age(
            spark, *paths, resume=True, **kwargs
        ).collect()

    assert run_ranking("first", as_of=AS_OF_DATE) == run_ranking(
        "again", as_of=AS_OF_DATE
    )
    with pytest.raises(ValueError, match="as_of"):
        run_ranking("later", as_of=date(2030, 1, 1))
    with pytest.raises(ValueError, match="legacy"):
        run_ranking("legacy", as_of=AS_OF_DATE, legacy=True)


def test_line_ids_are_consecutive_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    for name, numbers in {
        "a.txt": range(1, 200),
        "b.txt": range(200, 203),
        "c.txt": range(203, 300),
    }.items():
        write_text(tmp_path / name, list(map(str, numbers)))
    lines_df = read_numbered_lines(session, tmp_path)
    assert lines_df.dtypes == [
        ("line_id", "bigint"),
        ("file_name", "string"),
        ("line", "string"),
    ]
    assert sorted(lines_df.select("line_id", "line").collect()) == [
        (number, str(number)) for number in range(1, 300)
    ]


def test_rejected_archive_lines_keep_source_file_names(spark, tmp_path, monkeypatch):
    # Synthetic malformed input: two header lines.
    lines = [
        (1, "007", "id\tfriends"),
        (2, "007", "1\t2"),
        (3, "day 2: all.txt", "owner"),
    ]
    monkeypatch.setattr(queries, "scratch_path", lambda _, name: str(tmp_path / name))
    assert (
        queries.read_adjacency(
            spark, write_dataset(tmp_path / "dataset", friend_lines=lines)
        ).count()
        == 1
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        "file_name", "line"
    )
    assert sorted(rejected_df.collect()) == [
        ("007", "id\tfriends"),
        ("day 2: all.txt", "owner"),
    ]


def test_loaders_quarantine_malformed_lines(spark, tmp_path):
    # Synthetic malformed input: a header, a comment and invalid IDs.
    friends_path = write_text(
        tmp_path / "friends.txt",
        ["user_id\tfriends", "1\t3,2,x,1", "# resumed", "01\t2", "4"],
    )
    friend_lists_df = loading.load_friend_lists(
        spark, friends_path, tmp_path / "lists", tmp_path / "bad-lists"
    )
    assert sorted(friend_lists_df.collect()) == [(1, [2, 3], 2), (4, [], 1)]
    rejected_df = spark.read.parquet(str(tmp_path / "bad-lists")).select(
        "file_name", "line"
    )
    assert sorted(rejected_df.collect()) == [
        ("friends.txt", "# resumed"),
        ("friends.txt", "user_id\tfriends"),
    ]

    profiles_path = write_text(
        tmp_path / "people.txt", [SMALL_PROFILES[0], "id2,Bo", "1,Annie"]
    )
    profiles_df = loading.load_profiles(
        spark, profiles_path, tmp_path / "people", tmp_path / "bad-people"
    )
    assert profiles_df.collect() == [(1, "Annie", None, None, None, None, 3)]
    assert spark.read.parquet(str(tmp_path / "bad-people")).select(
        "line"
    ).collect() == [("id2,Bo",)]


def test_repair_friend_lists_is_idempotent(spark, tmp_path):
    friends_path = write_text(tmp_path / "friends.txt", ["1\t10,2,2,1", "2\t1", "5"])
    first_run_df = loading.repair_friend_lists(spark, friends_path, tmp_path / "once")
    assert dict(first_run_df.select("user_id", "added_count").collect()) == {
        1: 0,
        2: 0,
        5: 0,
        10: 1,
    }
    assert read_sorted_lines(tmp_path / "once") == ["1\t2,10", "10\t1", "2\t1", "5\t"]
    second_run_df = loading.repair_friend_lists(
        spark, tmp_path / "once", tmp_path / "twice"
    )
    assert read_sorted_lines(tmp_path / "twice") == read_sorted_lines(tmp_path / "once")
    assert second_run_df.filter("added_count > 0").isEmpty()


def test_cli_lists_builtin_query_and_writes_its_result(
    spark, odd_dir, tmp_path, capsys
):
    assert run("list") == 0
    assert "user_ages: The address and age" in capsys.readouterr().out
    assert (
        run("query", "user_ages", odd_dir, tmp_path / "ages", "--as-of", "2030-03-09")
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "ages")).filter("user_id = 700").first().age
        == 50
    )
