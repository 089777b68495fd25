"""Tests for id and date parsing, age calculation and time bucketing."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from kithgraph.functions.dates import (
    age_on,
    floor_time,
    legacy_age_on,
    next_birthday,
    parse_birth_date,
    utc_day,
)
from kithgraph.functions.ids import parse_id, parse_ids
from kithgraph.functions.text import normalized
from tests.brute_force import valid_id
from tests.datasets import LARGEST_ID, SMALLEST_ID, make_df

TEXT_SCHEMA = "text string"


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, TEXT_SCHEMA, [(text,) for text in texts])
    return df.select(expression(col("text"))).toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_parse_id_accepts_only_signed_ascii_digits_in_bigint_range(spark):
    valid = {"007": 7, " +7 ": 7, "-0": 0, "0" * 30 + "1": 1}
    valid |= {str(boundary): boundary for boundary in (LARGEST_ID, SMALLEST_ID)}
    invalid = [
        "",
        " ",
        "-",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1 ",
        "٣",
        "0x1",
        "1L",
        str(LARGEST_ID + 1),
        None,
    ]
    assert_expression_results(spark, parse_id, valid | dict.fromkeys(invalid))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0019,,, +-.x\x0b٣\u0085", max_size=30), min_size=20, max_size=40)
)
def test_parse_ids_matches_per_token_parsing(spark, texts):
    expected = [
        [
            parsed_id
            for parsed_id in map(valid_id, text.split(","))
            if parsed_id is not None
        ]
        for text in texts
    ]
    assert evaluate_expression(spark, parse_ids, texts) == expected


def test_parse_ids_handles_megabyte_input(spark):
    assert evaluate_expression(
        spark, parse_ids, [",".join(map(str, range(160_000)))]
    ) == [list(range(160_000))]


def test_parse_birth_date_requires_strict_format_and_valid_date(spark):
    valid = {
        "3/9/1980": date(1980, 3, 9),
        "03/09/1980": date(1980, 3, 9),
        "2/29/2000": date(2000, 2, 29),
    }
    edge_cases = {
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "12/31/9999": date(9999, 12, 31),
    }
    invalid = ["2/29/1900", "2/30/1990", "0/1/1990", "1/1/0000"]
    invalid += ["1/5/95", " 1/1/1990", "1/1/1990 00:00", "1990-01-01", None]
    assert_expression_results(
        spark, parse_birth_date, valid | edge_cases | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("as_of", "ages", "legacy_ages"),
    [
        (date(2025, 1, 15), [44, 34, 24, 54, 65, 20], [45, 35, 25, 54, 65, 20]),
        (date(2025, 2, 28), [44, 34, 24, 54, 65, 20], [45, 35, 25, 55, 65, 21]),
        (date(2025, 3, 1), [44, 34, 24, 54, 65, 21], [45, 35, 25, 55, 65, 21]),
        (date(2025, 6, 15), [45, 34, 25, 54, 65, 21], [45, 35, 25, 55, 65, 21]),
    ],
)
def test_ages(spark, as_of, ages, legacy_ages):
    birth_dates = [
        "3/10/1980",
        "12/5/1990",
        "6/15/2000",
        "6/16/1970",
        "1/1/1960",
        "2/29/2004",
    ]
    assert (
        evaluate_expression(
            spark, lambda text: age_on(parse_birth_date(text), as_of), birth_dates
        )
        == ages
    )
    assert (
        evaluate_expression(spark, lambda text: legacy_age_on(text, as_of), birth_dates)
        == legacy_ages
    )


def test_legacy_ages_accept_invalid_days_and_two_digit_years(spark):
    cases = {
        "2/30/1990": 35,
        "1/5/95": 1930,
        "1/1/1990 00:00": 35,
        "1/1/19901": None,
        "unknown": None,
    }
    assert_expression_results(
        spark, lambda text: legacy_age_on(text, date(2025, 6, 15)), cases
    )


@pytest.mark.parametrize(
    ("as_of", "cases"),
    [
        (
            date(2025, 12, 29),
            {"12/29/1990": date(2025, 12, 29), "1/2/1990": date(2026, 1, 2)},
        ),
        (date(2025, 2, 27), {"2/29/2004": date(2025, 3, 1)}),
        (date(2027, 3, 2), {"2/29/2004": date(2028, 2, 29)}),
    ],
)
def test_next_birthday(spark, as_of, cases):
    assert_expression_results(
        spark, lambda text: next_birthday(parse_birth_date(text), as_of), cases
    )


def test_time_buckets_use_utc_regardless_of_session_time_zone(strained):
    day_cases = {
        "2025-03-17T23:59:59.999999Z": date(2025, 3, 17),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert_expression_results(
        strained, lambda text: utc_day(text.cast("timestamp")), day_cases
    )
    hour_cases = {"1970-01-01T01:59:59Z": 3600, "1969-12-31T23:59:59Z": -3600}
    assert_expression_results(
        strained,
        lambda text: unix_seconds(
            floor_time(text.cast("timestamp"), timedelta(hours=1))
        ),
        hour_cases,
    )


def test_normalized_text_preserves_accents_and_tabs(spark):
    assert_expression_results(
        spark,
        normalized,
        {"  ÉMILE   Roy ": "émile roy", "ΟΔΟΣ": "οδος", "A\t B": "a\t b"},
    )
