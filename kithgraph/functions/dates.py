"""Birth dates, ages and UTC time buckets. All functions are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    lit,
    make_date,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

# Birth dates use month/day/year format. The legacy format allows short years and trailing text.
_BIRTH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_LEGACY_BIRTH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})(?![0-9])"


def parse_birth_date(text: Column) -> Column:
    """Strictly parse ``text`` as a Gregorian date, returning null if it is malformed or invalid."""
    return when(
        text.rlike(_BIRTH_DATE_PATTERN),
        regexp_replace(text, _BIRTH_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def age_on(dob: Column, as_of: date) -> Column:
    """Return the age in whole years on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = (
        month(dob) * 100 + dayofmonth(dob) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(dob) - is_before_birthday.cast("int")


def legacy_age_on(text: Column, as_of: date) -> Column:
    """Return the age used in legacy reports, which ignore the month and treat every birthday as being in January."""
    day = regexp_extract(text, _LEGACY_BIRTH_DATE_PATTERN, 2).try_cast("int")
    year = regexp_extract(text, _LEGACY_BIRTH_DATE_PATTERN, 3).try_cast("int")
    return as_of.year - year - (day > as_of.timetuple().tm_yday).cast("int")


def next_birthday(dob: Column, as_of: date) -> Column:
    """Return the first birthday on or after ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    this_year, next_year = (
        date_add(make_date(lit(year), month(dob), lit(1)), dayofmonth(dob) - 1)
        for year in (as_of.year, as_of.year + 1)
    )
    return when(this_year >= lit(as_of), this_year).otherwise(next_year)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration`` of elapsed time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the Unix epoch (midnight UTC)."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(floor_time(timestamp, day)) / day.total_seconds()).cast("int")
    )
