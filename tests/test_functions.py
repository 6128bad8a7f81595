"""Test column expressions against expected values and Python reference implementations."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tillhouse.datasets import MONEY, SALES, STORES
from tillhouse.functions import dates, keys, money, parsing, text
from tillhouse.runtime import create_local_dataframe


def evaluate(spark, function, values, data_type="string") -> dict:
    df = create_local_dataframe(
        spark, [[value] for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", function(F.col("value"))).collect())


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert evaluate(spark, function, expected, data_type) == expected


def make_numeric_strings() -> list[str | None]:
    rng = random.Random(1)
    symbols = "0123456789" * 2 + "...++--eE \t\x00\x7f,٣"
    random_strings = [
        "".join(rng.choices(symbols, k=rng.randint(1, 9))) for _ in range(6000)
    ]
    exponents = ["1e-999999999", "1e999999999", "0e99", "-.0E+77777", "5e-00001"]
    edge_cases = [
        "2147483647.9",
        "-2147483648.9",
        "2.99999999999999999999",
        "0" * 60 + "1.5",
    ]
    nines = "9" * 40
    near_integers = [
        f"2.{nines}",
        f"-0.{nines}",
        f"2{nines}e-40",
        f" .002{nines}E+3 ",
        f"0{nines}",
    ]
    return [
        *EDGE_CASE_NUMBERS,
        *random_strings,
        *exponents,
        *edge_cases,
        *near_integers,
        f"2147483647.{nines}",
    ]


def parse_reference_number(value: str | None) -> Decimal | None:
    pattern = r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*"
    match = re.fullmatch(pattern, value or "", re.ASCII)
    return Decimal(match[1]) if match and abs(float(match[1])) < 1e15 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_python_reference(spark, configure, ansi):
    def as_money(value):
        if (number := parse_reference_number(value)) is None:
            return None
        with localcontext(rounding=ROUND_HALF_UP):
            rounded = number.quantize(Decimal("0.01"))
        return rounded if abs(rounded) < 10**10 else None

    def as_int(value):
        number = parse_reference_number(value)
        return (
            int(number)
            if number is not None and -(2**31) <= int(number) < 2**31
            else None
        )

    configure({"spark.sql.ansi.enabled": ansi})
    inputs = make_numeric_strings()
    assert_maps(
        spark,
        lambda c: parsing.parse(c, MONEY),
        {value: as_money(value) for value in inputs},
    )
    assert_maps(spark, parsing.parse_int, {value: as_int(value) for value in inputs})


def test_parse_date_accepts_only_valid_iso_dates(spark):
    def as_date(value):
        try:
            match = re.fullmatch(r"\d{4}-\d\d-\d\d", value or "", re.ASCII)
            return date.fromisoformat(value) if match else None
        except ValueError:
            return None

    leap_day = "2024-02-29"
    chars = "0139-+ T\t\x00\x7f/"
    single_edits = {
        leap_day[:i] + char + leap_day[i + 1 :] for i in range(10) for char in chars
    }
    double_edits = {
        value[:i] + char + value[i + 1 :]
        for value in single_edits
        for i in range(10)
        for char in chars
    }
    assert_maps(
        spark,
        parsing.parse_date,
        {value: as_date(value) for value in {*EDGE_CASE_DATES, *double_edits}},
    )


def test_parse_flag(spark):
    expected = {
        "True": True,
        " y\t": True,
        "1": True,
        "NO": False,
        "f": False,
        "2": None,
        "": None,
    }
    assert_maps(spark, parsing.parse_flag, expected)


def test_business_keys_are_zero_padded_without_truncation(spark):
    expected = {7: "ST007", 0: "ST000", 12345: "ST12345", None: None}
    assert_maps(
        spark, lambda number: keys.business_key(number, STORES), expected, "long"
    )


def test_key_repair_is_idempotent(spark):
    long_key = "ST" + "9" * 30
    expected = {
        "st-7 ": "ST007",
        "ST0000": "ST000",
        "ST01234": "ST1234",
        long_key: long_key,
    }
    expected |= dict.fromkeys(["ST", "ST--7", "ST 7", "PR007", "ſt7", "ST٧", None])
    assert_maps(spark, lambda key: keys.repair_key(key, STORES), expected)
    assert_maps(
        spark,
        lambda key: keys.repair_key(keys.repair_key(key, STORES), STORES),
        expected,
    )


def test_key_number_extracts_numeric_suffix(spark):
    expected = {
        " tx0042\n": 42,
        "TX" + "9" * 18: 10**18 - 1,
        "TX" + "0" * 19: None,
        "TX-1": None,
    }
    assert_maps(spark, lambda key: keys.key_number(key, SALES), expected)


def test_city_extraction_and_name_normalisation(spark):
    cities = {
        "Shop Port Birch": "Port",
        " Shop\t Île\n": "Île",
        "Shop ": None,
        None: None,
    }
    assert_maps(spark, text.city_from_name, cities)
    assert_maps(
        spark, text.normalise_name, {" Oat\t MILK\n": "oat milk", "CRÈME": "crÈme"}
    )


def test_net_revenue_rounds_half_away_from_zero(spark):
    def compute_discounted_revenue(price):
        return money.net_revenue(price, F.lit(3), F.lit(Decimal("0.5")))

    expected = {
        Decimal("0.67"): Decimal("1.01"),
        Decimal("-0.67"): Decimal("-1.01"),
        None: None,
    }
    assert_maps(spark, compute_discounted_revenue, expected, "decimal(12,2)")


def test_weeks_run_from_monday_to_sunday(spark):
    days = [
        date(year, 12, 25) + timedelta(n) for year in (1969, 2024) for n in range(15)
    ]
    week_starts = {day: day - timedelta(day.weekday()) for day in days}
    complete_week_starts = {
        day: week_starts[day] - timedelta(0 if day.weekday() == 6 else 7)
        for day in days
    }
    assert_maps(
        spark,
        lambda day: dates.week_start_date(dates.week_number(day)),
        week_starts,
        "date",
    )
    assert_maps(
        spark,
        lambda day: dates.week_start_date(dates.last_complete_week(day)),
        complete_week_starts,
        "date",
    )


def test_month_labels_and_date_offsets(spark):
    assert_maps(spark, dates.month_label, {1: "01", 12: "12", None: None}, "int")
    offsets = {0: date(2024, 1, 1), 59: date(2024, 2, 29), 366: date(2025, 1, 1)}
    assert_maps(
        spark, lambda n: dates.date_offset(F.lit(date(2024, 1, 1)), n), offsets, "long"
    )
