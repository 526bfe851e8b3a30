"""Tests for amount parsing and timestamp arithmetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import frame
from tillbook.functions import times
from tillbook.functions.amounts import (
    exact_difference,
    to_amount,
    to_exact_amount,
    token_value,
)

# In New York, DST transitions make the first local time nonexistent and the second ambiguous.
DST_GAP_TIME = datetime(2020, 3, 8, 2, 30, 0, 123456)
DST_OVERLAP_TIME = datetime(2020, 11, 1, 1, 30)


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in frame(spark, schema, rows).select(expression).collect()]


def test_to_amount_parses_only_decimal_numbers(spark):
    valid = {" 12.5 ": 12.5, "1.2e-3": 0.0012, "+3E2": 300.0, "-.5": -0.5, "7.": 7.0}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "12,50",
        "1d",
        "0x10",
        "1 2",
        "1e",
        "7\n",
        "١٢",
        None,
    ]
    rows = [(text,) for text in [*valid, *invalid]]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(spark, "text string", rows, to_amount("text")) == expected


def test_exact_amounts_round_half_up_and_preserve_scale(spark):
    rows = [("0.000000015", "-0.000000025"), ("1e20", "0.00000001")]
    difference = exact_difference(to_exact_amount("a"), to_exact_amount("b"))
    assert evaluate(spark, "a string, b string", rows, difference) == [
        Decimal("0.00000005"),
        Decimal("99999999999999999999.99999999"),
    ]


def test_token_values_are_exact_beyond_64_bits(spark):
    cases = {
        ("9" * 36, 18): Decimal("9" * 18 + "." + "9" * 18),
        ("0" * 50 + "15", 1): Decimal("1.5"),
        ("1" + "0" * 18, 0): None,
        ("-1", 6): None,
        ("1.5", 6): None,
        ("1", 19): None,
        ("1", None): None,
    }
    values = evaluate(
        spark, "units string, places int", cases, token_value("units", "places")
    )
    assert values == list(cases.values())


def test_time_functions_ignore_session_time_zone(spark):
    def evaluate_at_dst(expression):
        return evaluate(
            spark,
            "at timestamp_ntz",
            [(DST_GAP_TIME,), (DST_OVERLAP_TIME,)],
            expression,
        )

    assert evaluate_at_dst(times.from_event_time(times.to_event_time("at"))) == [
        DST_GAP_TIME,
        DST_OVERLAP_TIME,
    ]
    assert evaluate_at_dst(
        times.seconds_between(times.timestamp_literal(DST_GAP_TIME), "at")
    ) == [
        0,
        (DST_OVERLAP_TIME - DST_GAP_TIME).total_seconds(),
    ]
    assert evaluate_at_dst(times.week_of("at")) == [
        date(2020, 3, 2),
        date(2020, 10, 26),
    ]
    assert evaluate_at_dst(times.part_of_day("at")) == ["00h", "00h"]
    assert evaluate_at_dst(times.period_number("at", timedelta(hours=1)) % 24) == [2, 1]
