import math
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from pacelake.functions import arrays, dates, geo, labels, measures, text
from pacelake.periods import Period, get_date_presets
from pacelake.session import create_local_df
from tests.builders import at
from tests.comparing import records


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input to its expected output."""

    def check_cases(expression, input_type, cases):
        input_df = create_local_df(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        results = records(input_df.select(expression(col("value")).alias("result")))
        assert [row["result"] for row in results] == list(cases.values())

    return check_cases


def test_workout_type_uses_first_matching_rule(check):
    cases = {
        "long TEMPO": "Tempo",
        "race interval": "Intervals",
        "Workout": "Intervals",
        "easy and\nlong": "Long Run",
        "Recovery race": "Easy",
        "Terrace": "Race",
        "wor\u212aout": "Base Run",
        "ｔｅｍｐｏ": "Base Run",
        "": "Base Run",
        None: "Base Run",
    }
    check(labels.workout_type, "string", cases)


def test_form_band_boundaries(check):
    cases = {
        10.1: "Detraining",
        10.0: "Fresh",
        3.0: "Optimal",
        -4.0: "Optimal",
        -10.0: "Heavy",
        -10.1: "Overreaching",
    }
    check(labels.form_band, "double", cases | {None: "No data"})


def test_ramp_band_boundaries(check):
    cases = {
        -0.1: "Detraining",
        0.0: "Conservative",
        3.0: "Conservative",
        5.0: "Optimal build",
        8.0: "Aggressive",
    }
    check(labels.ramp_band, "double", cases | {8.1: "High risk", None: "No data"})


def test_pace_text_truncates_using_input_type_precision(check):
    check(
        text.pace_text,
        "double",
        {5.0: "5:00", 5.1: "5:05", 5.999: "5:59", 0.0: "0:00", -1.0: None, None: None},
    )
    check(
        text.pace_text,
        "decimal(10,2)",
        {Decimal("5.10"): "5:06", Decimal("125.99"): "125:59"},
    )


def test_number_formatting_rounds_half_away_from_zero(check):
    cases = {
        12.25: "12.3",
        7.35: "7.4",
        0.1 + 0.35: "0.5",
        -0.04: "0.0",
        -0.05: "-0.1",
        1234.5: "1234.5",
        None: None,
    }
    check(lambda value: text.format_fixed(value, 1), "double", cases)
    check(
        text.grouped_text,
        "double",
        {1234.5: "1,235", 2.5: "3", 0.0: "0", -0.2: "0", 1e6: "1,000,000"},
    )


def test_tenths_rounds_half_to_even(check):
    check(measures.tenths, "double", {5.25: 5.2, 5.35: 5.4, 0.05: 0.0, None: None})


def test_parse_number_accepts_only_plain_numbers(check):
    invalid_cases = dict.fromkeys(["7,25", "--", "NaN", "Infinity", "7d", "", None])
    check(
        text.parse_number,
        "string",
        {"7.25": 7.25, " -3 ": -3.0, "1e3": 1000.0, ".5": 0.5} | invalid_cases,
    )


def test_parse_instant_applies_offset_and_defaults_to_utc(check):
    cases = {
        "2027-05-03T06:10:00Z": at("2027-05-03 06:10"),
        "2027-05-03T06:10:00.25+05:30": at("2027-05-03 00:40:00.25"),
        "2027-05-03T06:10:00": at("2027-05-03 06:10"),
    }
    check(
        text.parse_instant,
        "string",
        cases | dict.fromkeys(["2027", "2027-02-30T00:00:00Z", "noon", None]),
    )


def test_utc_day_truncates_timestamp_to_utc_date(check):
    cases = {
        at("2027-05-03 23:59:59.9"): date(2027, 5, 3),
        at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        None: None,
    }
    check(dates.utc_day, "timestamp", cases)


def test_great_circle_distance_between_antipodal_points(check):
    def distance_from_origin(longitude):
        return geo.great_circle_km(lit(0.0), lit(0.0), lit(0.0), longitude)

    check(
        distance_from_origin,
        "double",
        {180.0: pytest.approx(math.pi * 6371), 0.0: 0.0, None: None},
    )


def test_scan_array_carries_state_across_chunks(check):
    def step(acc, x):
        return acc / 3 + x

    series = [
        tuple(float(value) for value in range(length))
        for length in (0, 1, 31, 32, 33, 64, 100)
    ]
    cases = {
        numbers: list(accumulate(numbers, step, initial=1.0))[1:] for numbers in series
    }
    check(lambda numbers: arrays.scan_array(numbers, 1.0, step), "array<double>", cases)


def test_date_presets_handle_new_year_and_leap_day():
    assert get_date_presets(date(2027, 1, 1))["YTD"].days() == [date(2027, 1, 1)]
    week = get_date_presets(date(2028, 3, 3))["7 days"]
    assert week.start == date(2028, 2, 26)
    assert week.previous() == Period(date(2028, 2, 19), date(2028, 2, 25), "7 days")
    assert Period(date(2027, 1, 5), date(2027, 1, 1)).days() == []
