"""Data quality checks to run on an export before relying on the reports built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    size,
    split,
    when,
)

from kithgraph.functions.dates import parse_birth_date
from kithgraph.functions.ids import parse_ids
from kithgraph.functions.rows import union_all
from kithgraph.operators.adjacency import is_two_way, to_links
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import with_birth_dates
from kithgraph.sources.export import (
    friend_list_text,
    owner_id,
    profile_field,
    profile_id,
)


def _audit_source(
    lines: DataFrame, source: str, user_id: Column, is_malformed: Column
) -> DataFrame:
    keyed_lines = lines.withColumn("user_id", user_id)
    has_valid_id = col("user_id").isNotNull()
    is_blank = btrim("line", lit(" \t")) == ""
    totals = keyed_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(~has_valid_id & is_blank).alias("blank_lines"),
        count_if(~has_valid_id & ~is_blank).alias("bad_id_lines"),
        count_if(has_valid_id & is_malformed).alias("damaged_lines"),
        count("user_id").alias("readable_lines"),
    )
    # Every line after an id's first is a duplicate, so counting first occurrences avoids collecting each id's lines.
    first_line_counts = (
        keyed_lines.filter(has_valid_id)
        .groupBy("user_id")
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("first_lines"))
    )
    duplicate_count = col("readable_lines") - coalesce("first_lines", lit(0))
    file_stats = totals.join(first_line_counts, "file_name", "left").withColumn(
        "repeated_id_lines", duplicate_count
    )
    return file_stats.drop("readable_lines", "first_lines").select(
        lit(source).alias("source"), "*"
    )


def audit_files(friend_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Count the blank, unreadable, damaged and repeated lines of every input file.

    A readable friend line is damaged if its list holds a bad token, a profile line if its birth date is unusable.
    """
    has_bad_token = size(array_remove(split(friend_list_text(), ","), "")) > size(
        parse_ids(friend_list_text())
    )
    has_bad_date = parse_birth_date(profile_field("dob_raw")).isNull()
    friend_stats = _audit_source(friend_lines, "friends", owner_id(), has_bad_token)
    return friend_stats.unionByName(
        _audit_source(profile_lines, "profiles", profile_id(), has_bad_date)
    )


def check_symmetry(adjacency: DataFrame) -> DataFrame:
    """Return every pair with its reciprocity ``status``.

    The status is ``two_way``, ``not_returned``, or ``no_line`` if the target of a one-way link has no friend line.
    """
    network = Network.from_adjacency(adjacency)
    target_id = when(col("a_lists_b"), col("user_b")).otherwise(col("user_a"))
    one_way_pairs = network.pairs.filter(~is_two_way()).withColumn("user_id", target_id)
    list_owners = (
        adjacency.select("user_id").distinct().withColumn("status", lit("not_returned"))
    )
    classified_pairs = (
        network.hubs.join(one_way_pairs, list_owners, "user_id", "left")
        .drop("user_id")
        .fillna({"status": "no_line"})
    )
    return (
        network.pairs.filter(is_two_way())
        .withColumn("status", lit("two_way"))
        .unionByName(classified_pairs)
    )


def dangling_friend_ids(adjacency: DataFrame, records: DataFrame) -> DataFrame:
    """Return the referenced ids that lack a friend line, a profile or an age, with the number of users listing each."""
    flags = ["has_line", "has_profile", "has_age"]
    user_as_friend_id = col("user_id").alias("friend_id")
    id_occurrences = union_all(
        [
            to_links(adjacency),
            adjacency.select(user_as_friend_id, lit(True).alias("has_line")),
            with_birth_dates(records).select(
                user_as_friend_id,
                lit(True).alias("has_profile"),
                col("dob").isNotNull().alias("has_age"),
            ),
        ]
    )
    id_stats = id_occurrences.groupBy("friend_id").agg(
        *(coalesce(F.max(flag), lit(False)).alias(flag) for flag in flags),
        count("user_id").alias("listed_by"),
    )
    return id_stats.filter((col("listed_by") > 0) & ~(col("has_line") & col("has_age")))
