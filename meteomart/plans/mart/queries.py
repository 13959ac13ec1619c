"""Queries that build, describe and export the mart."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from meteomart.operators import (
    cleaning,
    climate,
    dashboard,
    export_listing,
    merge,
    star,
    views,
)
from meteomart.operators.changes import count_changed_rows
from meteomart.operators.merge import union_batches
from meteomart.operators.outcomes import FETCH_ORDER, decode_committed_rows
from meteomart.plans.history.queries import (
    clean_history,
    dedupe_keep_first,
    merge_history,
)
from meteomart.session import run_concurrently
from meteomart.sinks import exports, mart_store
from meteomart.sources.tables import read_table, ensure_splittable
from meteomart.storage import materialize, scratch_folder

_TEMPERATURE_AND_RAIN_SQL = """
    SELECT l.location_id, m.province_name, m.year, m.month, r.season, m.avg_temperature, r.total_rainfall
    FROM weather_monthly_summary m
    JOIN rainfall_patterns r USING (province_name, year, month)
    JOIN location_dim l USING (province_name)
"""


def _build_daily_facts(spark: SparkSession, tables: str) -> DataFrame:
    return star.aggregate_days(clean_history(spark, tables))


def _build_star(spark: SparkSession, tables: str) -> star.Star:
    return star.build_star(_build_daily_facts(spark, tables))


def assign_location_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Assign sequential IDs to the saved locations in name order."""
    return star.assign_location_ids(read_table(spark, tables, "locations"))


def location_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Build the location dimension: each province in the history with its ID and row count."""
    return star.location_dim(_build_daily_facts(spark, tables))


def date_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Build the date dimension: each date in the history with its calendar attributes and season."""
    return star.date_dim(_build_daily_facts(spark, tables))


def attach_location_id(spark: SparkSession, tables: str) -> DataFrame:
    """Add ``location_id`` to the cleaned hourly rows."""
    return star.attach_location_id(
        clean_history(spark, tables), location_dim(spark, tables)
    )


def weather_daily_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Build the fact table, with one row per province and day."""
    return _build_star(spark, tables).weather_daily_facts


def attach_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Add the calendar attributes and season to the daily facts."""
    return star.attach_calendar(weather_daily_facts(spark, tables))


def weather_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the daily measures by province and month."""
    return views.weather_monthly_summary(_build_daily_facts(spark, tables))


def temperature_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily temperatures with trailing 30-day moving averages of temperature and precipitation."""
    return views.temperature_trends(_build_daily_facts(spark, tables))


def rainfall_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate rainfall and rainy days by province and month."""
    return views.rainfall_patterns(_build_daily_facts(spark, tables))


def measured_days(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate deduplicated temperature and rainfall readings by province and day, accounting for missing hours."""
    return climate.aggregate_daily_readings(dedupe_keep_first(spark, tables))


def monthly_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each province's temperature and rainfall anomalies against the same month of the previous 30 years."""
    return climate.monthly_anomalies(measured_days(spark, tables))


def rain_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Find each province's spells of consecutive rainy or dry days."""
    return climate.rain_spells(measured_days(spark, tables))


def rain_intensity_maxima(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each province's annual maximum rainfall over 1 to 72 hours, from stored and newly fetched rows."""
    return climate.rain_intensity_maxima(merge_history(spark, tables))


def warming_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each province's temperature change per decade, from stored and newly fetched rows."""
    return climate.warming_trends(merge_history(spark, tables))


def sort_for_export(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the temperature trends for export: by province, then date descending."""
    return views.sort_for_export(
        "temperature_trends", temperature_trends(spark, tables)
    )


def mart_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize the mart and report its hourly row, fact and province counts, date range and size."""
    return mart_store.stored_statistics(spark, _materialize_scratch_mart(spark, tables))


def latest_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return each province's most recent daily mean temperature."""
    return dashboard.latest_temperature(_build_daily_facts(spark, tables))


def dashboard_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean temperature, total rainfall and rainy days by province, by month and overall."""
    return dashboard.dashboard_measures(_build_daily_facts(spark, tables))


def check_star_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows that violate each primary and foreign key constraint in the star schema."""
    return dashboard.check_star_keys(_build_star(spark, tables))


def _read_splittable_history(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_splittable(read_table(spark, tables, "weather_history"))


def _materialize_scratch_mart(spark: SparkSession, tables: str) -> str:
    clean_df = cleaning.clean_history(_read_splittable_history(spark, tables))
    return mart_store.materialize_mart(clean_df, scratch_folder(spark, "mart"))


def materialize_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Write the mart's four tables and read the fact table back."""
    return mart_store.open_star(
        spark, _materialize_scratch_mart(spark, tables)
    ).weather_daily_facts


def register_views(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize the mart, register its objects as views, and query monthly temperature and rainfall with SQL."""
    mart_store.register_views(spark, _materialize_scratch_mart(spark, tables))
    return spark.sql(_TEMPERATURE_AND_RAIN_SQL)


def _export_target(spark: SparkSession, tables: str) -> exports.ExportTarget:
    return exports.ExportTarget(
        scratch_folder(spark, "exports"), "mart", date.today(), mart_path=tables
    )


def _export_and_count_rows(
    spark: SparkSession, tables: str, file_format: str
) -> DataFrame:
    mart = _build_star(spark, tables)
    schemas = {name: df.schema for name, df in views.build_mart_objects(mart).items()}
    results = exports.raise_on_failure(
        exports.export_mart(mart, _export_target(spark, tables), file_format)
    )
    return union_batches(
        *(
            exports.read_export(
                spark, result.path, file_format, schemas[result.name]
            ).agg(lit(result.name).alias("object_name"), count("*").alias("row_count"))
            for result in results
        )
    )


def export_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Export the mart's six objects as Parquet with a manifest, and count the rows in each export."""
    return _export_and_count_rows(spark, tables, "parquet")


def export_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the mart's six objects as CSV with a manifest, and count the rows in each export."""
    return _export_and_count_rows(spark, tables, "csv")


def export_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Export only the fact table and read it back."""
    mart = _build_star(spark, tables)
    (result,) = exports.raise_on_failure(
        exports.export_facts(mart, _export_target(spark, tables), "parquet")
    )
    return exports.read_export(
        spark, result.path, "parquet", mart.weather_daily_facts.schema
    )


def republish_exports(
    spark: SparkSession, tables: str, export_date: date = date(2025, 1, 11)
) -> DataFrame:
    """Export the mart, merge newly fetched rows, overwrite that date's exports, and count changed rows in each."""
    scratch_dir = scratch_folder(spark, "republish")

    def publish_mart(clean_df: DataFrame) -> dict[tuple[str, str], DataFrame]:
        version = mart_store.materialize_mart(clean_df, f"{scratch_dir}/versions")
        mart = mart_store.open_star(spark, version)
        target = exports.ExportTarget(scratch_dir, "mart", export_date, version)
        schemas = {
            name: df.schema for name, df in views.build_mart_objects(mart).items()
        }
        return {
            (file_format, result.name): exports.read_export(
                spark, result.path, file_format, schemas[result.name]
            )
            for file_format in export_listing.FORMATS
            for result in exports.raise_on_failure(
                exports.export_mart(mart, target, file_format)
            )
        }

    history = _read_splittable_history(spark, tables)
    old_exports = publish_mart(cleaning.clean_history(history))
    # Materialize these rows before the second export overwrites their paths.
    snapshots = dict(
        zip(
            old_exports,
            run_concurrently(
                spark, *(partial(materialize, df) for df in old_exports.values())
            ),
        )
    )
    fetched = decode_committed_rows(read_table(spark, tables, "archive_responses"))
    new_exports = publish_mart(
        cleaning.clean_history(
            merge.merge_history(history, fetched, ["row_id", *FETCH_ORDER])
        )
    )
    return union_batches(
        *(
            count_changed_rows(
                snapshots[file_format, name], new_df, views.OBJECT_KEYS[name]
            ).select(
                lit(file_format).alias("file_format"),
                lit(name).alias("object_name"),
                "*",
            )
            for (file_format, name), new_df in new_exports.items()
        )
    )


def export_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Write a JSON manifest for each listed export folder, and read it back to report present and missing objects."""
    path = f"{scratch_folder(spark, 'manifests')}/json"
    exports.write_manifests(
        export_listing.group_export_folders(read_table(spark, tables, "export_files")),
        path,
    )
    return export_listing.build_export_manifest(exports.read_manifests(spark, path))
