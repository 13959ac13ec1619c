import csv
import itertools
import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, struct

from meteomart.functions.calendar import date_attributes
from meteomart.functions.json_text import is_json_object
from meteomart.functions.measures import (
    cast_code,
    parse_number,
    parse_numbers,
    round_measure,
)
from meteomart.functions.times import (
    format_time,
    parse_date,
    parse_timestamp,
    period_start,
)
from tests.builders import table


def evaluate(spark, column_fn, values, data_type="string"):
    df = table(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            df.select("position", column_fn(col("value"))).collect()
        )
    ]


def check(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_parse_timestamp_accepts_four_formats(spark):
    check(
        spark,
        parse_timestamp,
        {
            "2024-01-31T05:00": datetime(2024, 1, 31, 5),
            "2024-01-31 05:00": datetime(2024, 1, 31, 5),
            "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "0001-01-01 00:00:00": datetime(1, 1, 1),
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        },
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid = [
        *(
            None,
            "",
            "NaT",
            "2024",
            "06:12",
            "2024-01-31",
            "2024-01-31 05",
            "2024-1-31 05:00",
        ),
        *(
            " 2024-01-31 05:00",
            "2024-01-31 05:00 ",
            "2024-01-31 05:00\n",
            "2024-01-31t05:00",
        ),
        *(
            "2024-01-31T05:00Z",
            "2024-01-31 05:00:00.5",
            "２０２４-01-31 05:00",
            "0000-01-01 00:00",
        ),
        *(
            "2023-02-29 07:00",
            "2024-13-05 11:00",
            "2024-01-31 24:00",
            "2024-01-31 05:60",
            "2024-01-31 23:59:60",
        ),
    ]
    check(spark, parse_timestamp, dict.fromkeys(invalid))


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01",
        "2024-01-05 00:00",
        "2024-01-05\n",
    ]
    check(
        spark, parse_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )


def test_format_time_ignores_session_timezone_dst(spark):
    check(
        spark,
        format_time,
        {"2024-03-10T02:34": "02:34", "2024-01-01 06:34:59": "06:34", "bad": None},
    )


def test_periods_are_start_inclusive_and_end_exclusive(spark):
    expected = {
        datetime(2024, 3, 10, 2, 15): datetime(2024, 3, 10, 2, 15),
        datetime(2024, 3, 10, 2, 29, 59, 999_999): datetime(2024, 3, 10, 2, 15),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45),
    }
    check(
        spark, lambda timestamp: period_start(timestamp, 15), expected, "timestamp_ntz"
    )


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    numbers = {"7": 7.0, "-2.5": -2.5, "+007": 7.0, "1E3": 1000.0, "2.5e-1": 0.25}
    invalid = [
        "",
        "NaN",
        "inf",
        "1d",
        " 1",
        "1 ",
        "1\n",
        ".5",
        "5.",
        "1e",
        "0x10",
        "1,5",
        "٣",
    ]
    check(spark, parse_number, {**numbers, **dict.fromkeys(invalid)})


def test_parse_numbers_fast_path_matches_scalar_parser(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("1.-,f", repeat=length)
    ]
    array_results = evaluate(
        spark, lambda text: parse_numbers(array(lit(None), text, lit("2")))[1], texts
    )
    assert array_results == evaluate(spark, parse_number, texts)


def test_cast_code_rounds_and_returns_null_on_overflow(spark):
    check(
        spark,
        cast_code,
        {61.0: 61, 2.7: 3, 1e12: None, float("inf"): None, None: None},
        "double",
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.6749999999999: 2.68,
        2.67499999: 2.67,
        0.125: 0.13,
    }
    check(spark, round_measure, expected, "double")


def test_date_attributes_use_iso_weeks_and_sunday_based_day_of_week(spark):
    expected = {
        date(2023, 1, 1): (2023, 1, 1, 1, 52, 0, "Khô"),
        date(2024, 2, 29): (2024, 2, 29, 1, 9, 4, "Khô"),
        date(2024, 3, 1): (2024, 3, 1, 1, 9, 5, "Chuyển tiếp"),
        date(2024, 4, 30): (2024, 4, 30, 2, 18, 2, "Chuyển tiếp"),
        date(2024, 5, 1): (2024, 5, 1, 2, 18, 3, "Mưa"),
        date(2024, 9, 30): (2024, 9, 30, 3, 40, 1, "Mưa"),
        date(2024, 10, 1): (2024, 10, 1, 4, 40, 2, "Chuyển tiếp"),
        date(2024, 11, 1): (2024, 11, 1, 4, 44, 5, "Khô"),
        date(2024, 12, 30): (2024, 12, 30, 4, 1, 1, "Khô"),
    }
    check(spark, lambda day: struct(*date_attributes(day).values()), expected, "date")


def is_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        return False


def test_is_json_object_requires_single_well_formed_object(spark):
    # Synthetic inputs, including intentionally malformed JSON.
    texts = [
        *("{}", ' \r\n\t{"a": [1, {"b": null}]}\n', '{"a": 1e999}', '{"a": 1, "a": 2}'),
        *(
            None,
            "",
            " ",
            "null",
            "3",
            '"{}"',
            "[]",
            "[{}]",
            "<html>",
            "\ufeff{}",
            "\f{}",
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{},",
            "{}]",
            "{}] x",
            "{}}",
            "{},null]",
            '{"a": [1',
            '{"a": "',
        ),
        *(
            "{'a': 1}",
            "{a: 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": [1,]}',
            '{"a": "\n"}',
            '{"a": "\\q"}',
            "{/**/}",
        ),
    ]
    check(spark, is_json_object, {text: is_object(text) for text in texts})


def test_is_json_object_matches_stdlib_on_truncated_and_mutated_input(spark):
    # Intentionally corrupted copies of a synthetic API response.
    valid_json = '{"hourly": {"time": ["a\\"", null], "x": [-1.5e3, true]}, "daily": {"time": [], "y": {}}}'
    texts = [valid_json[:i] for i in range(len(valid_json) + 1)]
    texts += [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for replacement in ("", *'{}[]",')
    ]
    check(spark, is_json_object, {text: is_object(text) for text in texts})
