"""Read the input tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from meteomart import schema
from meteomart.session import FILES_PER_SPLIT, override_setting, limit_split_size
from meteomart.storage import store

# Sorting this many hourly rows takes about 700 MB of memory.
MAX_SPLIT_ROWS = 1_500_000

TABLE_SCHEMAS = {
    "weather_history": schema.RAW_HISTORY_SCHEMA,
    "archive_responses": schema.ATTEMPT_SCHEMA,
    "locations": schema.LOCATION_SCHEMA,
    "place_names": schema.PLACE_NAME_SCHEMA,
    "gazetteer": schema.GAZETTEER_SCHEMA,
    "bucket_files": schema.BUCKET_FILE_SCHEMA,
    "export_files": schema.EXPORT_FILE_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table with expensive rows, such as whole files, across all cores.

    Spark sizes input splits by compressed bytes, which can leave most cores idle on such text. A table with enough
    partitions is returned unchanged, so large tables are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def ensure_splittable(df: DataFrame) -> DataFrame:
    """Ensure that ``limit_split_size`` can split a Parquet table into partitions small enough to sort in memory.

    Split size does not bound row count: a task always reads whole row groups, and null or constant columns compress
    to almost nothing. If any partition would exceed ``MAX_SPLIT_ROWS``, the table is copied into smaller files.
    Otherwise it is returned unchanged. The check reads no column data.
    """
    spark = df.sparkSession
    with limit_split_size(spark):
        if (
            df.groupBy(spark_partition_id())
            .count()
            .filter(col("count") > MAX_SPLIT_ROWS)
            .isEmpty()
        ):
            return df
    with override_setting(
        spark, "spark.sql.files.maxRecordsPerFile", MAX_SPLIT_ROWS // FILES_PER_SPLIT
    ):
        return store(df)
