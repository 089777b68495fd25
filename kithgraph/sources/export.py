"""Read, parse and write the text export of friend lists and profiles.

Lines have the schema ``(line_id, file_name, line)``, where ``line_id`` increases through the export. They are read
from text files or from a Parquet archive of an export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    split,
    split_part,
    struct,
    substring_index,
)

from kithgraph.functions.ids import parse_id, parse_ids
from kithgraph.plans.scratch import materialize
from kithgraph.sources.files import publishing, read_repartitioned, write_new

LINE_SCHEMA = "line_id bigint, file_name string, line string"

# Positions of the comma-separated profile fields that are used; field 0 is the user id.
PROFILE_FIELDS = {"name": 1, "street": 3, "city": 4, "state": 5, "dob_raw": 9}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, a directory of text files, or an archive whose path ends in ``.parquet``.

    For text input, ``line_id`` is a struct that sorts by file path and then by position in the file. Unlike a line
    number, it needs no counting pass. Files in a ``file_name=NAME`` partition directory are the parts of file NAME.
    """
    if not path:
        raise ValueError("an input path is missing")
    if str(path).rstrip("/").endswith(".parquet"):
        return read_repartitioned(spark, path, LINE_SCHEMA)
    text_df = spark.read.text(str(path))
    file_name_col = "_metadata.file_name"
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(str(path))
        file_name_col = "file_name"
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("sequence"),
    )
    return text_df.select(
        position.alias("line_id"), file_name_col, col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but always return a bigint ``line_id``, for tables that store it.

    Text lines are numbered from 1 across all files, which takes an extra pass to count the lines in each input split.
    """
    lines = read_lines(spark, path)
    if dict(lines.dtypes)["line_id"] == "bigint":
        return lines
    flattened = lines.select("line_id.*", "file_name", "line")
    split_keys = ["file_path", "file_block_start"]
    split_sizes = flattened.groupBy(split_keys).agg(
        count("*").alias("size"), F.max("sequence").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(split_keys)) - col("last")
    offsets = materialize(split_sizes.select(*split_keys, offset.alias("shift")))
    return flattened.join(offsets, split_keys).selectExpr(
        "sequence + shift AS line_id", "file_name", "line"
    )


def write_lines(lines: DataFrame, folder: str, *, in_order: bool) -> None:
    """Write lines as text, globally sorted by ``line_id`` if ``in_order``, otherwise partitioned by ``file_name``."""
    with publishing(lines.sparkSession, folder) as staging_dir:
        if in_order:
            write_new(lines.orderBy("line_id").select("line"), staging_dir, "text")
        else:
            write_new(
                lines.select("line", "file_name"),
                staging_dir,
                "text",
                partition_by=["file_name"],
            )


def owner_id() -> Column:
    """Parse the user id at the start of a friend line, or return null if it is malformed."""
    return parse_id(substring_index("line", "\t", 1))


def friend_list_text() -> Column:
    """Extract the raw friend list from a friend line, or return an empty string if it is missing."""
    return split_part("line", lit("\t"), lit(2))


def profile_id() -> Column:
    """Parse the user id at the start of a profile line, or return null if it is malformed."""
    return parse_id(substring_index("line", ",", 1))


def profile_field(name: str) -> Column:
    """Extract a raw field from a profile line, or return null if the line has too few fields."""
    return get(
        split("line", ",", max(PROFILE_FIELDS.values()) + 2), PROFILE_FIELDS[name]
    )


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Parse ``owner<TAB>id,id,...`` lines into adjacency rows ``(line_id, user_id, friends)``.

    Invalid friend ids and lines with an invalid owner id are dropped. No other cleaning is applied: a user can have
    several rows, and a list can contain duplicates or self-references.
    """
    return lines.filter(owner_id().isNotNull()).select(
        "line_id",
        owner_id().alias("user_id"),
        parse_ids(friend_list_text()).alias("friends"),
    )


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Profile lines as records ``(line_id, user_id, name, street, city, state, dob_raw)``.

    Lines with a bad id are skipped. An id can have several records.
    """
    return lines.filter(profile_id().isNotNull()).select(
        "line_id",
        profile_id().alias("user_id"),
        *(profile_field(name).alias(name) for name in PROFILE_FIELDS),
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read the friend lines at ``path`` as adjacency rows."""
    return parse_friend_lines(read_lines(spark, path))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the profile lines at ``path`` as profile records."""
    return parse_profile_lines(read_lines(spark, path))
