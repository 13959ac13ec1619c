from datetime import date, timedelta

import pytest

from meteomart.operators import backlog
from meteomart.schema import LOCATION_SCHEMA
from tests.builders import raw_history, table, collect_sorted_tuples

AS_OF = date(2002, 7, 1)


@pytest.fixture
def starts(spark):
    history = raw_history(
        spark,
        ("A", "2002-13-01 00:00"),
        ("B", "2002-06-27 05:00"),
        ("B", "2001-01-01 00:00"),
        ("C", "2002-06-29T23:00"),
        ("D", "2002-06-30 00:00"),
        ("E", "2010-01-01 00:00"),
        ("b", "2002-06-30 00:00"),
        (None, "2002-06-30 00:00"),
    )
    return backlog.with_resume_dates(
        table(spark, LOCATION_SCHEMA, [(name, 1.0, 2.0) for name in "ABCDE"]), history
    )


def test_location_resumes_day_after_last_valid_timestamp(starts):
    assert collect_sorted_tuples(
        backlog.pending_locations(starts, AS_OF),
        "province_name",
        "last_date",
        "start_date",
    ) == [
        ("A", None, date(2000, 1, 1)),
        ("B", date(2002, 6, 27), date(2002, 6, 28)),
        ("C", date(2002, 6, 29), date(2002, 6, 30)),
    ]


def test_blocks_span_up_to_366_days_and_end_day_before_as_of_date(starts):
    assert collect_sorted_tuples(
        backlog.missing_date_blocks(starts, AS_OF),
        "province_name",
        "block_start",
        "block_end",
    ) == [
        ("A", date(2000, 1, 1), date(2000, 12, 31)),
        ("A", date(2001, 1, 1), date(2002, 1, 1)),
        ("A", date(2002, 1, 2), date(2002, 6, 30)),
        ("B", date(2002, 6, 28), date(2002, 6, 30)),
        ("C", date(2002, 6, 30), date(2002, 6, 30)),
    ]


@pytest.mark.parametrize("block_days", [1, 7, 456, 911, 912, 913])
def test_blocks_cover_missing_range_without_gaps_or_overlaps(starts, block_days):
    blocks = backlog.missing_date_blocks(
        starts.filter("province_name = 'A'"), AS_OF, block_days
    )
    bounds = collect_sorted_tuples(blocks, "block_start", "block_end")
    covered_dates = [
        start + timedelta(offset)
        for start, end in bounds
        for offset in range((end - start).days + 1)
    ]
    assert covered_dates == [
        date(2000, 1, 1) + timedelta(offset) for offset in range(912)
    ]
    assert len(bounds) == -(-912 // block_days)
