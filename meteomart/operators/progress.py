"""Track collector progress: how many days were due, requested and loaded into the history.

Day counts are computed from range endpoints, so a province that starts decades back costs no more than any other.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
)

from meteomart.functions.measures import zero_if_null
from meteomart.functions.times import date_key
from meteomart.operators.backlog import last_full_day
from meteomart.storage import materialize


def _count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end`` inclusive. Return 0 if the range is empty or either bound is null."""
    return greatest(datediff(end, start) + 1, lit(0)).cast("long")


def _count_requested_days(
    start_dates: DataFrame, attempts: DataFrame, last_due_date: Column
) -> DataFrame:
    """Count the due days covered by any logged block, per province. The window has one row per block start date."""
    preceding_window = (
        Window.partitionBy("province_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_date = greatest(
        "block_start",
        "start_date",
        date_add(F.max("block_end").over(preceding_window), 1),
    )
    return (
        attempts.groupBy("province_name", "block_start")
        .agg(F.max("block_end").alias("block_end"))
        .join(start_dates, "province_name")
        .withColumn(
            "new_days",
            _count_days_inclusive(
                first_uncovered_date, least("block_end", last_due_date)
            ),
        )
        .groupBy("province_name")
        .agg(F.sum("new_days").alias("asked_days"))
    )


def collector_progress(
    start_dates: DataFrame,
    attempts: DataFrame,
    fetched_rows: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Count due days by status for each row of ``with_resume_dates``, up to the day before ``as_of``.

    ``fetched_rows`` holds the history rows decoded from ``attempts``. A due day is *collected* if it has such a row,
    even a blank one. Otherwise it is *lost* if it precedes ``next_start``, since no daily run will request it again,
    and *pending* if not. ``unasked_days`` counts the due days that no logged request covered. If ``as_of`` is None,
    no days are due.
    """
    start_dates = materialize(start_dates.select("province_name", "start_date"))
    last_due_date = lit(as_of and last_full_day(as_of)).cast("date")
    start = col("start_date")
    day = col("date_key")
    collection_stats = (
        fetched_rows.select(
            "province_name", date_key(col("observed_at")).alias("date_key")
        )
        .distinct()
        .join(start_dates, "province_name")
        .groupBy("province_name")
        .agg(
            count_if(day.between(start, last_due_date)).alias("collected_days"),
            F.max(day).alias("last_date"),
        )
    )
    next_start = greatest(start, date_add("last_date", 1))
    due_days = _count_days_inclusive(start, last_due_date)
    collected_days = zero_if_null(col("collected_days"))
    pending_days = _count_days_inclusive(next_start, last_due_date)
    return (
        start_dates.join(collection_stats, "province_name", "left")
        .join(
            _count_requested_days(start_dates, attempts, last_due_date),
            "province_name",
            "left",
        )
        .select(
            "province_name",
            start,
            next_start.alias("next_start"),
            due_days.alias("due_days"),
            (due_days - least(zero_if_null(col("asked_days")), due_days)).alias(
                "unasked_days"
            ),
            collected_days.alias("collected_days"),
            (due_days - collected_days - pending_days).alias("lost_days"),
            pending_days.alias("pending_days"),
        )
    )
