"""Table-driven tests for the column expressions. The malformed ids and dates are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from saleday.functions import catalogue, clock, logic, orders, text
from saleday.sources.small import create_local_df
from tests.marketplace import epoch


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each (inputs..., expected) case."""

    def assert_cases(expression, schema: str, cases: list[tuple]):
        inputs = [case[:-1] for case in cases]
        results = create_local_df(spark, inputs, schema).select(expression).collect()
        assert [
            (*args, actual) for args, (actual,) in zip(inputs, results, strict=True)
        ] == cases

    return assert_cases


def test_parses_only_valid_iso_dates(check):
    invalid = [
        None,
        "",
        "tbc",
        "2024-10",
        "2024-1-5",
        "2024-09-31",
        "2023-02-29",
        "0000-01-01",
    ]
    invalid += [
        "11/11/2024",
        "2024-01-05 10:00:00",
        "2024-01-05T",
        "2024-01-05\n",
        "+024-01-05",
    ]
    cases = [
        ("  2024-02-29 ", date(2024, 2, 29)),
        *[(value, None) for value in invalid],
    ]
    check(text.readable_date("x"), "x string", cases)


def test_datetime_validation_is_strict(check):
    invalid = [None, "", "2024-01-05", "2024-01-05T10:00:00", "2024-01-05 24:00:00"]
    invalid += ["2024-02-30 10:00:00", "2024-01-05 10:00:60", " 2024-01-05 10:00:00"]
    # The first timestamp falls in a daylight saving gap in the test session's time zone.
    cases = [("2024-10-06 02:30:00", True), *[(value, False) for value in invalid]]
    check(text.is_valid_datetime(col("x")), "x string", cases)


def test_ids_must_be_signed_64_bit_integers(check):
    valid = [
        (" 17 ", 17),
        ("+017", 17),
        (str(-(2**63)), -(2**63)),
        (str(2**63 - 1), 2**63 - 1),
    ]
    invalid = [None, "", "-", "17.0", "1e3", "\t17", "17\n", "１７", str(2**63)]
    check(
        text.readable_id("x"), "x string", valid + [(value, None) for value in invalid]
    )


def test_spreadsheet_ids_are_rounded_half_away_from_zero(check):
    valid = [
        (value, 17) for value in (" 17 ", "17.0", "1.7E+01", "16.6", "16.5", ".17e2")
    ]
    invalid = [
        None,
        "",
        "abc",
        "NaN",
        "Infinity",
        "1e30",
        "-1e999",
        "17d",
        "0x11",
        str(2**63),
    ]
    cases = [*valid, ("-16.5", -17), *[(value, None) for value in invalid]]
    check(text.spreadsheet_id("x"), "x string", cases)


def test_business_day_starts_at_1am_utc(check):
    cases = [
        (3599, (date(1969, 12, 31), 23)),
        (3600, (date(1970, 1, 1), 0)),
        (1728521999, (date(2024, 10, 9), 23)),
        (1728522000, (date(2024, 10, 10), 0)),
    ]
    check(
        struct(clock.business_day(), clock.business_hour()),
        "create_timestamp bigint",
        cases,
    )


def test_day_filters_include_the_first_and_last_second(check):
    days = [date(2024, 10, 4), date(2024, 10, 1), date(2024, 10, 2), date(2024, 10, 2)]
    inside = ["2024-10-01", "2024-10-02 23:59:59", "2024-10-04", "2024-10-04 23:59:59"]
    outside = ["2024-09-30 23:59:59", "2024-10-03", "2024-10-03 23:59:59", "2024-10-05"]
    cases = [(epoch(timestamp), timestamp in inside) for timestamp in inside + outside]
    check(clock.placed_on(days), "create_timestamp bigint", cases)
    check(clock.placed_on([]), "create_timestamp bigint", [(0, False)])


def test_net_price_rounds_unit_rebate_and_handles_zero_or_null_quantity(check):
    ten, tick = Decimal(10), Decimal("0.0001")
    cases = [
        (ten, Decimal(1), 3, Decimal("10.3333")),
        (ten, tick, 2, ten + tick),
        (ten, tick, -2, ten - tick),
        (ten, ten, 1, Decimal(20)),
        (ten, Decimal(0), 5, ten),
        (ten, Decimal(0), 0, None),
        (ten, Decimal(0), None, None),
        (ten, None, 1, None),
        (None, ten, 1, None),
    ]
    schema = "item_price_pp decimal(18,4), rebate_amt decimal(18,4), item_amount int"
    check(orders.net_price(), schema, cases)


def test_missing_category_level_is_null(check):
    missing = [None, [], [None], [[]], [["1:a"]], [["1:a", None]], [["1:a", "b"]]]
    missing.append([["1:a"], ["1:a", "2:only in the second path"]])
    cases = [
        ([["1:a", "2: b:c"]], " b"),
        ([["1:a", "2:"]], ""),
        *[(m, None) for m in missing],
    ]
    check(catalogue.category_level("x", 2), "x array<array<string>>", cases)


def test_unknown_status_has_null_label(check):
    cases = [
        (0, "delete"),
        (4, "invalid"),
        (5, "invalid"),
        (8, None),
        (-1, None),
        (None, None),
    ]
    check(catalogue.item_status_label(), "item_status int", cases)


@pytest.mark.parametrize(
    ("values", "kept"), [(None, [1, 2, None]), ([], []), ([2, None], [2])]
)
def test_optional_filter(check, values, kept):
    cases = [(value, value in kept) for value in (1, 2, None)]
    check(logic.holds(logic.optional_in("x", values)), "x int", cases)
