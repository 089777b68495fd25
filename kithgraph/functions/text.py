"""Column expressions for normalizing and formatting profile text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    transform,
    trim,
    when,
)

NULL_TEXT = "null"


def printed(value: Column) -> Column:
    """Cast ``value`` to a string for reports, rendering nulls as the text ``null``."""
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def address() -> Column:
    """Concatenate a profile's raw fields as ``street,city,state``. Return null if any of them is missing."""
    return concat("street", lit(","), "city", lit(","), "state")


def state_or_null() -> Column:
    """Return a profile's state, or null if it is missing or empty."""
    return when(col("state") != "", col("state"))


def normalized(text: Column | str) -> Column:
    """Lowercase ``text``, trim it and collapse repeated spaces."""
    return lower(regexp_replace(trim(text), " {2,}", " "))


def format_details(friends: Column | str) -> Column:
    """Format an array of structs with name and state fields as ``[name:state,name:state]``."""
    items = transform(
        friends,
        lambda friend: concat_ws(
            ":", printed(friend["name"]), printed(friend["state"])
        ),
    )
    return concat(lit("["), array_join(items, ","), lit("]"))
