"""Entry points that run the jobs on a dataset directory and write to scratch space. Lists are returned as strings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.functions.ids import format_ids
from kithgraph.functions.rows import union_all
from kithgraph.jobs import audit, loading, reports
from kithgraph.plans.ranking import ranked_top_k
from kithgraph.plans.scratch import scratch_path
from kithgraph.sources.reports import MUTUAL_FRIENDS_TEXT, read_report


def _make_scratch_dirs(spark: SparkSession, *names: str) -> dict[str, str]:
    return {f"{name}_dir": scratch_path(spark, name) for name in names}


def _export_friend_lines(spark: SparkSession, sf_dir: str) -> str:
    return Dataset(spark, sf_dir).as_text("friend_lines", in_order=False)


def _export_input_files(
    spark: SparkSession, sf_dir: str, *, last_list_counts: bool = False
) -> tuple[str, str]:
    dataset = Dataset(spark, sf_dir)
    return dataset.as_text("friend_lines", in_order=last_list_counts), dataset.as_text(
        "profile_lines", in_order=True
    )


def mutual_friends(
    spark: SparkSession, sf_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Build the report of each directly connected pair's mutual friends from friend-list text, and read it back."""
    report_dir = scratch_path(spark, "report")
    reports.run_mutual_friends(
        spark, _export_friend_lines(spark, sf_dir), report_dir, legacy=legacy
    )
    return read_report(spark, report_dir, MUTUAL_FRIENDS_TEXT)


def repeated_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the mutual-friend report in legacy mode, where duplicate ids and lines appear as mutual friends."""
    return mutual_friends(spark, sf_dir, legacy=True)


def legacy_report_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairs whose mutual friends differ between the legacy report and the cleaned report."""
    friends_path = Dataset(spark, sf_dir).path("friend_lines")
    dirs = _make_scratch_dirs(spark, "old", "new", "output")
    reports.run_mutual_friends(spark, friends_path, dirs["old_dir"], legacy=True)
    reports.run_mutual_friends(spark, friends_path, dirs["new_dir"])
    changed_pairs = reports.reconcile_pair_reports(spark, **dirs)
    return changed_pairs.withColumns(
        {column: format_ids(column) for column in ("old_friends", "new_friends")}
    )


def top_mutual_pairs(
    spark: SparkSession, sf_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Return the ten connected pairs with the most mutual friends, ranked from the stored report."""
    dirs = _make_scratch_dirs(spark, "output", "intermediate")
    return reports.run_top_mutual_pairs(
        spark, _export_friend_lines(spark, sf_dir), **dirs, legacy=legacy
    )


def top_mutual_pairs_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten pairs in legacy mode, which counts mutual friends on uncleaned lists."""
    return top_mutual_pairs(spark, sf_dir, legacy=True)


def mutual_counts_from_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each pair's mutual friends using only the stored report."""
    report_dir = scratch_path(spark, "report")
    reports.run_mutual_friends(
        spark, Dataset(spark, sf_dir).path("friend_lines"), report_dir
    )
    return reports.count_reported_friends(spark, report_dir)


def mutual_friend_details(
    spark: SparkSession, sf_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Build the report of the names and states of each connected pair's mutual friends from export text."""
    dirs = _make_scratch_dirs(spark, "output")
    return reports.run_mutual_friend_details(
        spark, *_export_input_files(spark, sf_dir), **dirs, legacy=legacy
    )


def mutual_friend_details_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the details report in legacy mode, which uses uncleaned lists and drops friends with no state."""
    return mutual_friend_details(spark, sf_dir, legacy=True)


def top_min_friend_age(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten users with the highest minimum friend age and their addresses, ranked from the stored report."""
    dirs = _make_scratch_dirs(spark, "intermediate", "output", "rejects")
    return reports.run_top_min_friend_age(
        spark, *_export_input_files(spark, sf_dir), **dirs, as_of=as_of
    )


def min_friend_age_legacy(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each user's minimum friend age in legacy mode, with ranks for the top ten users."""
    input_paths = _export_input_files(spark, sf_dir, last_list_counts=True)
    dirs = _make_scratch_dirs(spark, "intermediate", "output")
    top_users = reports.run_top_min_friend_age(
        spark, *input_paths, **dirs, as_of=as_of, legacy=True
    )
    ranks = ranked_top_k(top_users, "min_friend_age", ["user_id"]).select(
        "user_id", "place"
    )
    return reports.read_youngest_friends(spark, dirs["intermediate_dir"]).join(
        ranks, "user_id", "left"
    )


def min_friend_age_from_report(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each user's address and minimum friend age using only the stored report."""
    dataset = Dataset(spark, sf_dir)
    report_dir = scratch_path(spark, "report")
    reports.run_youngest_friends(
        spark,
        dataset.path("friend_lines"),
        dataset.path("profile_lines"),
        report_dir,
        as_of=as_of,
    )
    return reports.read_youngest_friends(spark, report_dir)


def read_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load friend-list text into a table with one cleaned list per user."""
    adjacency = loading.load_friend_lists(
        spark,
        _export_friend_lines(spark, sf_dir),
        **_make_scratch_dirs(spark, "output", "rejects"),
    )
    return adjacency.select(
        "user_id",
        format_ids("friends").alias("friends"),
        size("friends").cast("bigint").alias("friend_count"),
        "line_count",
    )


def read_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load profile lines into a table with the latest record for each user."""
    profiles_path = Dataset(spark, sf_dir).path("profile_lines")
    return loading.load_profiles(
        spark, profiles_path, **_make_scratch_dirs(spark, "output", "rejects")
    )


def parse_birth_dates(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return every profile record with an ``is_valid`` flag, plus the birth date and age for valid records."""
    profiles_path = Dataset(spark, sf_dir).path("profile_lines")
    valid_and_rejected = loading.validate_birth_dates(
        spark,
        profiles_path,
        **_make_scratch_dirs(spark, "output", "rejects"),
        as_of=as_of,
    )
    is_valid = col("dob").isNotNull().alias("is_valid")
    return union_all(valid_and_rejected).select(
        "line_id", "user_id", "dob_raw", is_valid, "dob", "age"
    )


def repair_friend_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a cleaned, symmetric copy of the friend lists, with the number of links added to each."""
    friends_path = Dataset(spark, sf_dir).path("friend_lines")
    repaired = loading.repair_friend_lists(
        spark, friends_path, **_make_scratch_dirs(spark, "output")
    )
    return repaired.withColumn("friends", format_ids("friends"))


def input_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The blank, unreadable, damaged and repeated lines of every input file, counted."""
    dataset = Dataset(spark, sf_dir)
    return audit.audit_files(
        dataset.table("friend_lines"), dataset.table("profile_lines")
    )


def canonical_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per connected pair, with its link directions and reciprocity status."""
    return audit.check_symmetry(Dataset(spark, sf_dir).adjacency)


def dangling_friend_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the referenced friend ids that lack a friend line, a profile or a valid birth date."""
    dataset = Dataset(spark, sf_dir)
    return audit.dangling_friend_ids(dataset.adjacency, dataset.records)
