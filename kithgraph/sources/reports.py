"""Text reports: one ``key<TAB>value`` line per row, with missing values written as ``null``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    split,
    substr,
    substring_index,
    when,
)

from kithgraph.functions.ids import ID_LIST_TYPE, format_ids, empty_id_array
from kithgraph.functions.text import NULL_TEXT, format_details, printed
from kithgraph.sources.files import publish, require_complete


@dataclass(frozen=True)
class ReportLayout:
    """Defines how a row is serialized to a line's key and value, and how those are parsed into typed columns."""

    key: Callable[[], Column]
    value: Callable[[], Column]
    parse: Callable[[Column, Column], list[Column]]


def pair_key() -> Column:
    return concat_ws(",", "user_a", "user_b")


def _split_ids(text: Column) -> Column:
    return when(text == "", empty_id_array()).otherwise(
        split(text, ",").cast(ID_LIST_TYPE)
    )


def _pair_layout(
    column: str,
    to_text: Callable[[Column], Column],
    from_text: Callable[[Column], Column],
) -> ReportLayout:
    def parse(key: Column, value: Column) -> list[Column]:
        return [
            substring_index(key, ",", 1).cast("bigint").alias("user_a"),
            substring_index(key, ",", -1).cast("bigint").alias("user_b"),
            from_text(value).alias(column),
        ]

    return ReportLayout(pair_key, lambda: to_text(col(column)), parse)


def _age_layout(separator: str) -> ReportLayout:
    def parse(key: Column, value: Column) -> list[Column]:
        # An address may contain the separator, so split on its last occurrence.
        age = substring_index(value, separator, -1)
        address = left(value, length(value) - length(age) - 1)
        return [
            key.cast("bigint").alias("user_id"),
            when(address != NULL_TEXT, address).alias("address"),
            when(age != NULL_TEXT, age.cast("int")).alias("min_friend_age"),
        ]

    return ReportLayout(
        lambda: col("user_id").cast("string"),
        lambda: concat_ws(
            separator, printed(col("address")), printed(col("min_friend_age"))
        ),
        parse,
    )


# user_a,user_b<TAB>id,id,...
MUTUAL_FRIENDS = _pair_layout("mutual_friends", format_ids, _split_ids)
# Same format, with the id list kept as a string.
MUTUAL_FRIENDS_TEXT = _pair_layout("mutual_friends", printed, lambda text: text)
# user_a,user_b<TAB>count
MUTUAL_COUNTS = _pair_layout("mutual_count", printed, lambda text: text.cast("bigint"))
# user_a,user_b<TAB>[name:state,name:state]; names may contain colons, so the value is read back as a string.
MUTUAL_DETAILS = _pair_layout("details", format_details, lambda text: text)
# user_id<TAB>street,city,state:age
YOUNGEST_FRIENDS = _age_layout(":")
# user_id<TAB>street,city,state,age
YOUNGEST_FRIEND_RANKING = _age_layout(",")


def sort_by_pair_key(df: DataFrame) -> DataFrame:
    """Sort each partition, and thus each output file, lexicographically by key: ``2,10`` before ``2,3``."""
    return df.sortWithinPartitions(pair_key())


def write_report(df: DataFrame, folder: str, layout: ReportLayout) -> None:
    """Write ``df`` as text files to a new ``folder``, one file per partition, preserving row order."""
    publish(
        df.select(concat(layout.key(), lit("\t"), layout.value()).alias("line")),
        folder,
        "text",
    )


def read_report(spark: SparkSession, folder: str, layout: ReportLayout) -> DataFrame:
    """Parse a report into typed rows. Raise ``IncompleteOutputError`` if it is missing or incomplete."""
    require_complete(spark, folder)
    key = substring_index("value", "\t", 1)
    return spark.read.text(str(folder)).select(
        layout.parse(key, substr("value", length(key) + 2))
    )
