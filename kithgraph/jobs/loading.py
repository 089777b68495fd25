"""Jobs that convert raw export text into typed Parquet tables or cleaned text. Each returns the data it wrote."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if

from kithgraph.functions.dates import age_on
from kithgraph.functions.ids import format_ids
from kithgraph.functions.rows import union_all
from kithgraph.operators.adjacency import merge_lists, sorted_ids
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import latest_profiles, parse_birth_dates
from kithgraph.plans.scratch import materialize
from kithgraph.sources.export import (
    PROFILE_FIELDS,
    owner_id,
    parse_friend_lines,
    parse_profile_lines,
    profile_id,
    read_adjacency,
    read_numbered_lines,
)
from kithgraph.sources.files import publish, require_new_folders


def load_friend_lists(
    spark: SparkSession, friends_path: str, output_dir: str, rejects_dir: str
) -> DataFrame:
    """Write one cleaned, typed friend list per user. Lines with an invalid owner id go to ``rejects_dir``."""
    require_new_folders(spark, output_dir, rejects_dir)
    lines = read_numbered_lines(spark, friends_path)
    publish(lines.filter(owner_id().isNull()), rejects_dir)
    return publish(merge_lists(parse_friend_lines(lines)), output_dir)


def load_profiles(
    spark: SparkSession, profiles_path: str, output_dir: str, rejects_dir: str
) -> DataFrame:
    """Write the latest profile record for each user. Lines with an invalid id go to ``rejects_dir``."""
    require_new_folders(spark, output_dir, rejects_dir)
    lines = read_numbered_lines(spark, profiles_path)
    publish(lines.filter(profile_id().isNull()), rejects_dir)
    profiles = latest_profiles(parse_profile_lines(lines))
    return publish(profiles.select("user_id", *PROFILE_FIELDS, "line_id"), output_dir)


def validate_birth_dates(
    spark: SparkSession,
    profiles_path: str,
    output_dir: str,
    rejects_dir: str,
    *,
    as_of: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the profile records with a valid birth date, adding date and age. The rest go to ``rejects_dir``."""
    require_new_folders(spark, output_dir, rejects_dir)
    records = parse_profile_lines(read_numbered_lines(spark, profiles_path))
    accepted, rejected = parse_birth_dates(
        records.select("line_id", "user_id", "dob_raw")
    )
    with_age = accepted.withColumn("age", age_on(col("dob"), as_of or date.today()))
    return publish(with_age, output_dir), publish(rejected, rejects_dir)


def repair_friend_lists(
    spark: SparkSession, friends_path: str, output_dir: str
) -> DataFrame:
    """Write a cleaned copy of the friend lists in the input format, adding any missing reverse links.

    Returns ``(user_id, friends, added_count)``, where ``added_count`` is the number of links that were missing.
    """
    require_new_folders(spark, output_dir)
    adjacency = read_adjacency(spark, friends_path)
    entries = union_all(
        [Network.from_adjacency(adjacency).sides, adjacency.select("user_id")]
    )
    repaired = materialize(
        entries.groupBy("user_id").agg(
            sorted_ids("friend_id").alias("friends"),
            count_if(~col("lists")).alias("added_count"),
        )
    )
    publish(
        repaired.select(
            concat_ws("\t", "user_id", format_ids("friends")).alias("line")
        ),
        output_dir,
        "text",
    )
    return repaired
