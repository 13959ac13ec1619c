import json
from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from meteomart.operators.responses import (
    attach_daily,
    decode_daily,
    decode_hourly,
    validate_responses,
)
from meteomart.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from tests.builders import (
    archive_response_body,
    attempt,
    attempt_log,
    table,
    collect_sorted_tuples,
)

HOUR, DAY = "2024-01-01T00:00", "2024-01-01"


def body(hourly=None, daily=None):
    """Build a JSON response body for one hour and one day, optionally adding or overriding fields."""
    return json.dumps(
        {
            "hourly": {"time": [HOUR], **(hourly or {})},
            "daily": {"time": [DAY], **(daily or {})},
        }
    )


# Synthetic response bodies, including deliberately malformed ones.
BODIES_BY_EXPECTED_RESULT = {
    ("unreadable", None, None, None): [
        *(None, "", "<html>busy</html>", "null", f"[{body()}]"),
        *(
            body()[:-1],
            body() + " x",
            body() + body(),
            body({"precipitation": [float("nan")]}),
        ),
        body() + ',{"meteomart_end_of_text":true}] junk',
    ],
    ("missing_section", None, None, None): [
        "{}",
        json.dumps({"hourly": {"time": [HOUR], "precipitation": []}}),
        *(
            json.dumps({"hourly": section, "daily": {"time": []}})
            for section in ([{"time": []}], "x", "", 3, None)
        ),
        *(
            body(daily={"time": time})
            for time in (None, DAY, "[]", "", 5, {"time": []})
        ),
        body().replace("hourly", "Hourly"),
        body().replace("time", "Time", 1),
    ],
    ("ragged", None, None, None): [
        body({"temperature_2m": [1, 2]}),
        body({"vapour_pressure_deficit": []}),
        body({"time": [], "weather_code": [None]}),
        body({"precipitation": None, "cloud_cover": 3}, {"sunset": [HOUR, HOUR]}),
    ],
    ("empty", 0, 1, 0): [body({"time": [], "precipitation": []})],
    ("ok", 1, 1, 0): [
        body(),
        f" {body()}\n",
        body()[:-1] + ', "meteomart_end_of_text": true}',
        body(
            {"unknown": [1, 2], "Precipitation": [], "sunrise": []},
            {"daily_sunset": [], "cloud_cover": []},
        ),
        body({"precipitation": None, "cloud_cover": [None], "weather_code": [61.0]}),
        body(
            {
                "precipitation": 5,
                "cloud_cover": "[1, 2]",
                "pressure_msl": {"time": [1, 2]},
            }
        ),
        json.dumps(
            {
                "daily": {"sunset": {"a": []}, "time": [DAY]},
                "x": {"daily": 1},
                "hourly": {"time": [HOUR]},
            }
        ),
    ],
    ("ok", 4, 0, 3): [
        body({"time": [None, "bad", DAY, "2024-01-01 05:00:00"]}, {"time": []})
    ],
}


def test_each_successful_response_gets_first_matching_verdict(spark):
    cases = [
        (text, expected)
        for expected, bodies in BODIES_BY_EXPECTED_RESULT.items()
        for text in bodies
    ]
    attempts_df = attempt_log(
        spark,
        [
            *(attempt(body=text) for text, _ in cases),
            attempt(429, body=body()),
            attempt(None),
        ],
    )
    results = collect_sorted_tuples(validate_responses(attempts_df))
    assert len(results) == len(cases)
    assert [(text, row[2:]) for (text, _), row in zip(cases, results)] == cases


def responses(spark, **bodies):
    return table(spark, "province_name string, body string", bodies.items())


MIXED_BODY = body(
    {
        "time": [HOUR, "2024-01-01T01:00", "2024-01-02T00:00", "bad"],
        "temperature_2m": [20.5, None, 19, 1],
        "weather_code": [3, 61.0, 0, 0],
    },
    {
        "time": ["bad", DAY, DAY],
        "weather_code": [1, 61, 2],
        "sunrise": [None, "2024-01-01T06:34", None],
        "sunset": [None, "bad", None],
    },
)


def test_hourly_arrays_are_exploded_into_rows(spark):
    hourly_df = decode_hourly(responses(spark, A=MIXED_BODY))
    assert collect_sorted_tuples(
        hourly_df,
        "entry_index",
        "observed_at",
        "date_key",
        "temperature_2m",
        "weather_code",
    ) == [
        (0, datetime(2024, 1, 1), date(2024, 1, 1), 20.5, 3),
        (1, datetime(2024, 1, 1, 1), date(2024, 1, 1), None, 61),
        (2, datetime(2024, 1, 2), date(2024, 1, 2), 19, 0),
        (3, None, None, 1, 0),
    ]


def test_daily_arrays_are_exploded_into_rows_with_hh_mm_times(spark):
    daily_df = decode_daily(responses(spark, A=MIXED_BODY))
    assert collect_sorted_tuples(
        daily_df,
        "entry_index",
        "date_key",
        "daily_weather_code",
        "daily_sunrise",
        "daily_sunset",
    ) == [
        (0, None, 1, None, None),
        (1, date(2024, 1, 1), 61, "06:34", None),
        (2, date(2024, 1, 1), 2, None, None),
    ]


def test_hourly_rows_get_first_matching_daily_entry_from_same_response(spark):
    result_df = attach_daily(
        responses(
            spark,
            A=MIXED_BODY,
            B=body(daily={"weather_code": [55]}),
            C=body(daily={"time": []}),
        )
    )
    assert result_df.select(HISTORY_COLUMNS).dtypes == [
        (f.name, f.dataType.simpleString()) for f in HISTORY_SCHEMA
    ]
    assert collect_sorted_tuples(
        result_df, "province_name", "entry_index", "daily_weather_code", "daily_sunrise"
    ) == [
        ("A", 0, 61, "06:34"),
        ("A", 1, 61, "06:34"),
        ("A", 2, None, None),
        ("A", 3, None, None),
        ("B", 0, 55, None),
        ("C", 0, None, None),
    ]


@pytest.mark.parametrize("entry", ["n/a", True])
def test_type_mismatch_nulls_only_the_affected_entry(spark, entry):
    # Synthetic entries with deliberately wrong types.
    mistyped_body = body(
        {
            "time": [HOUR] * 3,
            "temperature_2m": [1.5, entry, 3],
            "cloud_cover": 7,
            "precipitation": [0] * 3,
        }
    )
    assert collect_sorted_tuples(
        validate_responses(attempt_log(spark, [attempt(body=mistyped_body)])), "verdict"
    ) == [("ok",)]
    assert collect_sorted_tuples(
        attach_daily(responses(spark, A=mistyped_body)),
        "temperature_2m",
        "cloud_cover",
        "precipitation",
    ) == [
        (1.5, None, 0),
        (3, None, 0),
        (None, None, 0),
    ]


KEYS = st.sampled_from(
    ["hourly", "daily", "time", "temperature_2m", "weather_code", "sunrise"]
)
ANY_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.sampled_from([HOUR, DAY, ""]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=4,
)
ANY_FIELDS = st.dictionaries(KEYS, ANY_JSON, max_size=3)


@given(st.lists(st.builds(body, ANY_FIELDS, ANY_FIELDS), min_size=40, max_size=60))
@example([body({"weather_code": [[], None]})])
def test_arbitrary_bodies_never_raise_and_valid_bodies_yield_one_row_per_hour(
    spark, bodies
):
    attempts_df = attempt_log(spark, [attempt(body=text) for text in bodies])
    valid_df = validate_responses(attempts_df).filter("verdict = 'ok'")
    result_df = attach_daily(attempts_df.join(valid_df, "response_id", "left_semi"))
    assert collect_sorted_tuples(
        result_df.groupBy("response_id").count()
    ) == collect_sorted_tuples(valid_df, "response_id", "hourly_entries")


def test_full_year_response_is_decoded(spark):
    result_df = attach_daily(
        responses(spark, A=archive_response_body(date(2024, 1, 1), date(2024, 12, 31)))
    )
    assert result_df.filter("daily_weather_code = 61").count() == 2 * 366
