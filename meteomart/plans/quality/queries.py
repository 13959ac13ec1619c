"""Data quality queries that detect gaps and invalid values in the history before they reach a dashboard."""

from pyspark.sql import DataFrame, SparkSession

from meteomart.operators import gaps, quality
from meteomart.plans.buckets.queries import read_first_available
from meteomart.plans.collection.queries import usable_responses
from meteomart.plans.history.queries import dedupe_keep_first
from meteomart.plans.mart.queries import measured_days
from meteomart.sources.tables import read_table


def _read_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather_history")


def _read_locations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "locations")


def history_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the missing date ranges between each province's first and last observation."""
    return gaps.history_gaps(gaps.observed_days(_read_history(spark, tables)))


def repair_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Plan the requests needed to backfill each location's missing and incomplete days."""
    return gaps.plan_backfill_blocks(
        _read_locations(spark, tables), _read_history(spark, tables)
    )


def incomplete_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Find successful responses that are missing hourly readings for their requested block."""
    return gaps.incomplete_answers(usable_responses(spark, tables))


def borrow_missing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Impute temperature and rainfall for each missing day from the nearest neighbour with data for that day."""
    return gaps.impute_missing_days(
        _read_locations(spark, tables), measured_days(spark, tables)
    )


def interpolate_temperatures(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate hourly temperatures across gaps of up to five hours."""
    return gaps.interpolate_temperatures(dedupe_keep_first(spark, tables))


def impossible_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Find hourly readings outside the physically possible range."""
    return quality.impossible_readings(_read_history(spark, tables))


def ignored_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find corrections that are discarded when deduplication keeps the first row for each hour."""
    return quality.find_ignored_revisions(_read_history(spark, tables), "row_id")


def daily_field_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Find daily extremes, means and sums that are inconsistent with their hourly readings."""
    return quality.daily_field_mismatches(dedupe_keep_first(spark, tables))


def neighbour_deviations(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how far each province's daily temperature deviates from that of all its nearest neighbours."""
    return quality.neighbour_deviations(
        _read_locations(spark, tables), measured_days(spark, tables)
    )


def reconcile_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Count each bucket's rows that match, differ from or are missing from the history."""
    return quality.reconcile_uploads(
        read_first_available(spark, tables), dedupe_keep_first(spark, tables)
    )


def respelled_provinces(spark: SparkSession, tables: str) -> DataFrame:
    """Find province names in the history that are not saved locations, and suggest a likely match for each."""
    return quality.respelled_provinces(
        _read_locations(spark, tables), _read_history(spark, tables)
    )


def zero_fill_bias(spark: SparkSession, tables: str) -> DataFrame:
    """Report the monthly mean temperatures biased by zero-filling missing readings, and the size of the bias."""
    return quality.zero_fill_bias(_read_history(spark, tables))
