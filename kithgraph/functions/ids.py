"""Parse and format user ids: an optional sign and ASCII digits that fit a bigint, with surrounding spaces allowed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_extract_all,
    when,
)

ID_LIST_TYPE = "array<bigint>"

_ID_PATTERN = r" *+([+-]?[0-9]++) *+"


def empty_id_array() -> Column:
    """Return an empty array of ids."""
    return array().cast(ID_LIST_TYPE)


def parse_id(token: Column) -> Column:
    """Parse ``token`` as an id, so ``007`` becomes 7. Return null if it is invalid."""
    return when(token.rlike(rf"\A{_ID_PATTERN}\z"), token.try_cast("bigint"))


def parse_ids(text: Column) -> Column:
    """Parse the valid ids in a comma-separated list, preserving order and duplicates. Never returns null."""
    tokens = regexp_extract_all(
        coalesce(text, lit("")), lit(rf"(?:\A|,){_ID_PATTERN}(?=,|\z)"), 1
    )
    return array_compact(tokens.try_cast(ID_LIST_TYPE))


def format_ids(ids: Column | str) -> Column:
    """Format an array of ids as a comma-separated string of decimal integers."""
    return array_join(
        (col(ids) if isinstance(ids, str) else ids).cast("array<string>"), ","
    )


def ordered_pair(left: str, right: str) -> list[Column]:
    """Order two non-null id columns as ``user_a <= user_b``, so both directions of a link have the same key."""
    return [least(left, right).alias("user_a"), greatest(left, right).alias("user_b")]
