from datetime import datetime

import pytest
from pyspark.sql import Observation

from meteomart.operators import cleaning, merge
from meteomart.schema import HISTORY_COLUMNS
from tests.builders import raw_history, table, temperature, collect_sorted_tuples

MIDNIGHT = datetime(2024, 1, 1)
ONE = datetime(2024, 1, 1, 1)
NAN = float("nan")


def test_invalid_timestamps_are_dropped_and_counted(spark):
    history = raw_history(
        spark,
        ("A", "2024-01-01T00:00"),
        ("A", "NaT"),
        ("A", None),
        (None, "2024-01-01 01:00"),
    )
    counts = Observation()
    assert collect_sorted_tuples(
        cleaning.drop_invalid_timestamps(history, counts), "observed_at"
    ) == [(MIDNIGHT,), (ONE,)]
    assert counts.get == {"rows_read": 4, "rows_dropped": 2}


@pytest.mark.parametrize(("missing", "filler"), [("zero", 0), ("skip", None)])
def test_cleaning_treats_nan_as_null_and_keeps_duplicates(spark, missing, filler):
    history = raw_history(
        spark,
        *((None, "2024-01-01 00:00", temperature(value)) for value in (None, NAN)),
    )
    cleaned_df = cleaning.clean_history(history, missing)
    columns = ("temperature_2m", "weather_code", "province_name", "daily_sunrise")
    assert (
        collect_sorted_tuples(cleaned_df, *columns)
        == [(filler, filler, None, None)] * 2
    )


def test_rejects_unknown_missing_value_strategy(spark):
    with pytest.raises(ValueError, match="missing"):
        cleaning.clean_history(raw_history(spark), "guess")


def test_history_sorts_by_code_point_with_null_provinces_last(spark):
    names = [None, "Đà Nẵng", "Yên Bái", "an", "Yên Bái"]
    timestamps = [f"2024-01-01 0{hour}:00" for hour in (0, 0, 1, 0, 0)]
    sorted_df = cleaning.sort_history(
        cleaning.parse_times(raw_history(spark, *zip(names, timestamps)))
    )
    assert [row.row_id for row in sorted_df.collect()] == [4, 2, 3, 1, 0]


def test_filter_province_requires_exact_match(spark):
    history = raw_history(
        spark, *((name, None) for name in ("Huế", "huế", "Huế ", None))
    )
    assert collect_sorted_tuples(
        cleaning.filter_province(history, "Huế"), "row_id"
    ) == [(0,)]


def test_sample_returns_first_rows_in_ingestion_order(spark):
    history = raw_history(spark, *[("A", None)] * 9)
    assert collect_sorted_tuples(
        cleaning.sample_rows(history, "row_id", 2), "row_id"
    ) == [(0,), (1,)]


def test_unions_batches_by_name_and_keeps_duplicates(spark):
    first = table(spark, "a int, b int", [(1, 2)])
    second = table(spark, "c int, a int", [(3, 1)])
    assert collect_sorted_tuples(merge.union_batches(first, second, first)) == [
        (1, 2, None),
        (1, 2, None),
        (1, None, 3),
    ]


def test_dedupe_keeps_first_row_with_mixed_timestamp_formats_and_null_provinces(spark):
    rows = [
        (name, timestamp)
        for name in ("A", "a", None)
        for timestamp in ("2024-01-01T00:00", "2024-01-01 00:00:00")
    ]
    deduped_df = merge.dedupe_keep_first(
        cleaning.parse_times(raw_history(spark, *rows)), ["row_id"]
    )
    assert collect_sorted_tuples(deduped_df, "row_id") == [(0,), (2,), (4,)]


def test_merge_prefers_existing_rows_and_is_idempotent(spark):
    existing_df = raw_history(
        spark, ("A", "bad"), ("A", "bad"), ("A", "2024-01-01 00:00:00", temperature(20))
    )
    batch_df = raw_history(
        spark,
        ("A", "2024-01-01T00:00", temperature(99)),
        ("A", "2024-01-01T01:00", temperature(21)),
        ("A", "2024-01-01T01:00", temperature(22)),
    )
    merged_df = merge.merge_history(existing_df, batch_df, ["row_id"])
    assert merged_df.columns == HISTORY_COLUMNS
    assert collect_sorted_tuples(merged_df, "observed_at", "temperature_2m") == [
        (MIDNIGHT, 20),
        (ONE, 21),
    ]
    assert collect_sorted_tuples(
        merge.merge_history(merged_df, batch_df, ["row_id"])
    ) == collect_sorted_tuples(merged_df)


def test_filter_new_rows_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    schema = "province_name string, observed_at timestamp_ntz"
    batch_df = table(spark, schema, [(None, MIDNIGHT), ("", MIDNIGHT), (None, ONE)])
    assert collect_sorted_tuples(
        merge.filter_new_rows(batch_df, table(spark, schema, [(None, MIDNIGHT)]))
    ) == [("", MIDNIGHT), (None, ONE)]
