"""The four report jobs, which read the text export and write text reports.

Each input is a file or a directory of files. Output directories must not already exist, and only become visible once
the write is complete. Each job reads back and returns the report it wrote. ``legacy=True`` produces the values of
:mod:`kithgraph.operators.legacy` in the same report formats.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sort_array

from kithgraph import api
from kithgraph.functions.dates import legacy_age_on, parse_birth_date
from kithgraph.functions.rows import diff_by_key
from kithgraph.operators.adjacency import PAIR_KEYS
from kithgraph.operators.ages import top_min_friend_age
from kithgraph.operators.legacy import legacy_mutual_counts
from kithgraph.operators.mutual import mutual_counts, top_mutual_pairs
from kithgraph.plans.ranking import DEFAULT_K
from kithgraph.plans.scratch import scratch_scope
from kithgraph.sources import reports
from kithgraph.sources.export import (
    parse_profile_lines,
    read_adjacency,
    read_numbered_lines,
    read_profiles,
)
from kithgraph.sources.files import (
    exists,
    is_complete,
    pin_parameters,
    publish,
    require_complete,
    require_new_folders,
)
from kithgraph.sources.reports import read_report, sort_by_pair_key, write_report

log = logging.getLogger(__name__)


def _needs_first_stage(
    spark: SparkSession,
    intermediate_dir: str,
    output_dir: str,
    resume: bool,
    **parameters: object,
) -> bool:
    if resume and intermediate_dir and exists(spark, intermediate_dir):
        require_complete(spark, intermediate_dir)
        pin_parameters(spark, intermediate_dir, **parameters)
        log.info("reusing the report in %s", intermediate_dir)
        return False
    require_new_folders(spark, intermediate_dir, output_dir)
    return True


def run_mutual_friends(
    spark: SparkSession, friends_path: str, output_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Write the mutual friends of every directly connected pair."""
    require_new_folders(spark, output_dir)
    with scratch_scope(spark):
        mutual = api.mutual_friends(read_adjacency(spark, friends_path), legacy=legacy)
        write_report(sort_by_pair_key(mutual), output_dir, reports.MUTUAL_FRIENDS)
    pin_parameters(spark, output_dir, legacy=legacy)
    return read_report(spark, output_dir, reports.MUTUAL_FRIENDS)


def count_reported_friends(
    spark: SparkSession, report_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` using only a saved mutual-friend report."""
    mutual = read_report(spark, report_dir, reports.MUTUAL_FRIENDS)
    return legacy_mutual_counts(mutual) if legacy else mutual_counts(mutual)


def rank_pair_report(
    spark: SparkSession,
    report_dir: str,
    output_dir: str,
    *,
    k: int = DEFAULT_K,
    legacy: bool = False,
) -> DataFrame:
    """Rank a saved mutual-friend report and write the top ``k`` pairs to a single file in rank order."""
    top_pairs = top_mutual_pairs(
        count_reported_friends(spark, report_dir, legacy=legacy), k
    )
    write_report(top_pairs, output_dir, reports.MUTUAL_COUNTS)
    return read_report(spark, output_dir, reports.MUTUAL_COUNTS)


def run_top_mutual_pairs(
    spark: SparkSession,
    friends_path: str,
    output_dir: str,
    intermediate_dir: str,
    *,
    k: int = DEFAULT_K,
    legacy: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Write the intermediate mutual-friend report, then the pairs with the most mutual friends.

    With ``resume``, a complete report from an earlier run in ``intermediate_dir`` is reused instead of recomputed.
    A report generated with different parameters is rejected.
    """
    if _needs_first_stage(spark, intermediate_dir, output_dir, resume, legacy=legacy):
        run_mutual_friends(spark, friends_path, intermediate_dir, legacy=legacy)
    return rank_pair_report(spark, intermediate_dir, output_dir, k=k, legacy=legacy)


def reconcile_pair_reports(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str
) -> DataFrame:
    """Write the pairs that differ between two mutual-friend reports, ignoring row order and friend list order."""
    old, new = (
        read_report(spark, report_dir, reports.MUTUAL_FRIENDS).withColumn(
            "ids", sort_array("mutual_friends")
        )
        for report_dir in (old_dir, new_dir)
    )
    changed = diff_by_key(old, new, PAIR_KEYS, "ids").withColumnsRenamed(
        {"old": "old_friends", "new": "new_friends"}
    )
    return publish(changed, output_dir)


def run_mutual_friend_details(
    spark: SparkSession,
    friends_path: str,
    profiles_path: str,
    output_dir: str,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Write the name and state of the mutual friends of every directly connected pair."""
    require_new_folders(spark, output_dir)
    with scratch_scope(spark):
        adjacency = read_adjacency(spark, friends_path)
        profiles = read_profiles(spark, profiles_path)
        details = api.mutual_friend_details(adjacency, profiles, legacy=legacy)
        write_report(sort_by_pair_key(details), output_dir, reports.MUTUAL_DETAILS)
    return read_report(spark, output_dir, reports.MUTUAL_DETAILS)


def _log_rejected_profiles(rejected: DataFrame, rejects_dir: str | None) -> None:
    if rejects_dir:
        rejected = publish(rejected, rejects_dir)
    if count := rejected.count():
        location_hint = f"; they are kept in {rejects_dir}" if rejects_dir else ""
        log.warning(
            "skipped %d profile lines with an invalid birth date%s",
            count,
            location_hint,
        )


def run_youngest_friends(
    spark: SparkSession,
    friends_path: str,
    profiles_path: str,
    output_dir: str,
    *,
    as_of: date | None = None,
    legacy: bool = False,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Write, for every user with a friend, their address and the age of their youngest friend.

    Ages are computed on ``as_of``, which defaults to today. Profile lines with an invalid birth date are skipped and
    their count is logged. They are also written to ``rejects_dir`` if it is set.
    """
    as_of = as_of or date.today()
    require_new_folders(spark, output_dir, *([rejects_dir] if rejects_dir else []))
    with scratch_scope(spark):
        adjacency = read_adjacency(spark, friends_path)
        profiles = read_profiles(spark, profiles_path)
        youngest = api.youngest_friends(adjacency, profiles, as_of, legacy=legacy)
        parsed = (
            legacy_age_on(col("dob_raw"), as_of)
            if legacy
            else parse_birth_date(col("dob_raw"))
        )
        source_rows = (
            parse_profile_lines(read_numbered_lines(spark, profiles_path))
            if rejects_dir
            else profiles
        )
        _log_rejected_profiles(source_rows.filter(parsed.isNull()), rejects_dir)
        write_report(youngest, output_dir, reports.YOUNGEST_FRIENDS)
    pin_parameters(spark, output_dir, as_of=as_of, legacy=legacy)
    return read_youngest_friends(spark, output_dir)


def read_youngest_friends(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read ``(user_id, address, min_friend_age)`` from a saved youngest-friend report."""
    return read_report(spark, report_dir, reports.YOUNGEST_FRIENDS)


def rank_age_report(
    spark: SparkSession, report_dir: str, output_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Rank a saved youngest-friend report and write the top ``k`` users to a single file in rank order."""
    top_users = top_min_friend_age(read_youngest_friends(spark, report_dir), k)
    write_report(top_users, output_dir, reports.YOUNGEST_FRIEND_RANKING)
    return read_report(spark, output_dir, reports.YOUNGEST_FRIEND_RANKING)


def run_top_min_friend_age(
    spark: SparkSession,
    friends_path: str,
    profiles_path: str,
    intermediate_dir: str,
    output_dir: str,
    *,
    as_of: date | None = None,
    k: int = DEFAULT_K,
    legacy: bool = False,
    resume: bool = False,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Write the intermediate youngest-friend report, then the users with the highest minimum friend age.

    With ``resume``, a complete report from an earlier run in ``intermediate_dir`` is reused instead of recomputed.
    A report generated with different parameters is rejected.
    """
    as_of = as_of or date.today()
    if _needs_first_stage(
        spark, intermediate_dir, output_dir, resume, as_of=as_of, legacy=legacy
    ):
        if resume and rejects_dir and is_complete(spark, rejects_dir):
            rejects_dir = None
        run_youngest_friends(
            spark,
            friends_path,
            profiles_path,
            intermediate_dir,
            as_of=as_of,
            legacy=legacy,
            rejects_dir=rejects_dir,
        )
    return rank_age_report(spark, intermediate_dir, output_dir, k=k)
