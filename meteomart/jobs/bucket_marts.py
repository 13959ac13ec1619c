"""Build marts for multiple installations in a single job.

Every step is keyed by bucket, so the number of Spark jobs is independent of the number of marts, and large buckets
are distributed across the cluster. All four tables are partitioned by a hash of the bucket name, because the name
may contain arbitrary characters.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, sha2, when

from meteomart import storage
from meteomart.operators.cleaning import clean_history
from meteomart.operators.merge import union_batches
from meteomart.operators.star import Star, aggregate_days, build_star
from meteomart.operators.views import build_mart_objects
from meteomart.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from meteomart.session import run_concurrently, override_setting
from meteomart.sinks.mart_store import STAR_SCHEMAS

VIEW_PREFIX = "bucket_"

_GROUP_COLUMNS = ["bucket_name"]
_HOURLY_TABLE = "raw_weather"
_DIMENSIONS = ("location_dim", "date_dim")
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _bucket_key() -> Column:
    return sha2("bucket_name", 256)


def _task_count(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def _write_table(df: DataFrame, folder: str, name: str) -> None:
    keyed = df.withColumn("bucket_key", _bucket_key())
    if name in _DIMENSIONS:
        # Per-file overhead dominates here. With size-based partitioning, one task would write every bucket's files.
        balanced = keyed.repartition(_task_count(df.sparkSession), "bucket_key")
    else:
        # Rebalance to write one file per small bucket and split large buckets.
        balanced = keyed.hint("rebalance", "bucket_key")
    balanced.write.parquet(f"{folder}/{name}", partitionBy="bucket_key")


def _read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    def read_table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(
            f"bucket_name string, {schema}, bucket_key string"
        ).parquet(f"{folder}/{name}")

    # Limit partition discovery parallelism; by default Spark starts one task per directory.
    with override_setting(spark, _LISTING_PARALLELISM_CONF, _task_count(spark)):
        return {
            name: read_table(name, schema)
            for name, schema in {
                _HOURLY_TABLE: HISTORY_SCHEMA.toDDL(),
                **STAR_SCHEMAS,
            }.items()
        }


def store_bucket_marts(history: DataFrame, root: str) -> str:
    """Write each bucket's cleaned hourly data and star schema as a new version under ``root`` and return its path.

    ``history`` is scanned twice. For a materialized table, this is cheaper than reading back one file per bucket.
    """
    spark = history.sparkSession
    folder = storage.next_version(spark, root)
    cleaned = clean_history(history.select(*_GROUP_COLUMNS, *HISTORY_COLUMNS))
    tables = {
        _HOURLY_TABLE: cleaned,
        **vars(build_star(aggregate_days(cleaned, by=_GROUP_COLUMNS), _GROUP_COLUMNS)),
    }
    run_concurrently(
        spark,
        *(partial(_write_table, table, folder, name) for name, table in tables.items()),
    )
    storage.mark_complete(spark, folder)
    return folder


def _register_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    star = Star(**{name: tables[name].drop("bucket_key") for name in STAR_SCHEMAS})
    views = {
        _HOURLY_TABLE: tables[_HOURLY_TABLE].drop("bucket_key"),
        **build_mart_objects(star, _GROUP_COLUMNS),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(VIEW_PREFIX + name)
    return views


def register_bucket_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register the four stored tables and three derived views as ``bucket_<name>`` temp views and return them."""
    return _register_views(_read_tables(spark, folder))


def _get_file_stats(name: str, table: DataFrame) -> DataFrame:
    """Compute each file's row count, date range and size in a single scan. Buckets never contain empty files."""
    day = col("date_key") if name == "date_dim" else lit(None).cast("date")
    return table.groupBy(
        *_GROUP_COLUMNS, "_metadata.file_name", "_metadata.file_size"
    ).agg(
        lit(name).alias("table"),
        count("*").alias("rows"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
    )


def build_bucket_marts(buckets: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Build and register marts from ``read_first_available`` output; return stats per ``bucket_name`` in ``buckets``.

    Hourly records are not deduplicated. ``dropped_rows`` counts rows with an invalid timestamp; the other metrics
    come from the written tables. A bucket with no valid rows writes nothing and reports null dates and zero counts.
    """
    spark = history.sparkSession
    with storage.temporary_folder(spark, "uploads") as temp_folder:
        history = storage.store(history, temp_folder)
        dropped_count = count_if(isnull("observed_at")).alias("dropped_rows")
        load_stats = storage.materialize(
            history.groupBy(*_GROUP_COLUMNS, "source", "is_complete").agg(dropped_count)
        )
        folder = store_bucket_marts(history, root)

    def sum_row_counts(name: str) -> Column:
        return F.sum(when(col("table") == name, col("rows")))

    tables = _read_tables(spark, folder)
    monthly_counts = (
        _register_views(tables)["weather_monthly_summary"]
        .groupBy(*_GROUP_COLUMNS)
        .agg(lit("weather_monthly_summary").alias("table"), count("*").alias("rows"))
    )
    partial_stats = union_batches(
        monthly_counts,
        *(_get_file_stats(name, table) for name, table in tables.items()),
    )
    mart_stats = partial_stats.groupBy(*_GROUP_COLUMNS).agg(
        sum_row_counts(_HOURLY_TABLE).alias("raw_rows"),
        sum_row_counts("weather_daily_facts").alias("fact_rows"),
        sum_row_counts("weather_monthly_summary").alias("monthly_rows"),
        sum_row_counts("location_dim").alias("provinces"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.sum("file_size").alias("size_bytes"),
    )
    return (
        buckets.select(*_GROUP_COLUMNS)
        .distinct()
        .join(load_stats, _GROUP_COLUMNS, "left")
        .join(mart_stats, _GROUP_COLUMNS, "left")
        .na.fill(0)
    )
