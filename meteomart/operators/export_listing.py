"""Build manifests for dated export folders from a file listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    rint,
    size,
    split,
    struct,
    substring_index,
    when,
)

from meteomart.functions.columns import evaluate_once
from meteomart.functions.times import parse_date

FORMATS = ("parquet", "csv")

# The objects in a full export, in manifest order.
EXPORTED_OBJECTS = {
    "location_dim": "One row per province",
    "date_dim": "One row per observed date, with its calendar parts and season",
    "weather_daily_facts": "Measures per province and day",
    "weather_monthly_summary": "Measures per province and month",
    "temperature_trends": "Daily temperatures with 30-day moving means of temperature and rain",
    "rainfall_patterns": "Rain and rainy days per province and month",
}

FOLDER_KEY = ["mart_name", "file_format", "export_date"]

_BYTES_PER_MB = 2**20


def group_export_folders(listing_df: DataFrame) -> DataFrame:
    """Group a listing of ``file_path`` and ``size_bytes`` into one row per export folder, with a ``files`` array.

    Paths that do not match ``<mart>/<format>/<yyyy-MM-dd>/<object>.<format>`` are ignored. Sizes are in MiB,
    rounded half to even to two decimals, and ``total_size_mb`` is the sum of the rounded sizes.
    """
    mart, file_format, date_str, file_name = (get("parts", index) for index in range(4))
    object_name = substring_index(file_name, ".", 1)
    is_export = (
        (size("parts") == 4)
        & (mart != "")
        & file_format.isin(*FORMATS)
        & object_name.isin(*EXPORTED_OBJECTS)
        & (file_name == concat_ws(".", object_name, file_format))
    )
    # Dividing by a power of two and summing whole hundredths are both exact in floating point.
    size_hundredths = rint(col("size_bytes") / _BYTES_PER_MB * 100)
    exports_df = (
        listing_df.select(
            "size_bytes", evaluate_once(split("file_path", "/")).alias("parts")
        )
        .filter(is_export)
        .select(mart, file_format, parse_date(date_str), object_name, size_hundredths)
        .toDF(*FOLDER_KEY, "name", "hundredths")
        .filter(isnotnull("export_date"))
    )
    sizes_df = exports_df.groupBy(*FOLDER_KEY).agg(
        *map(_size_mb, EXPORTED_OBJECTS),
        (F.sum("hundredths") / 100).alias("total_size_mb"),
    )
    files = array_compact(array(*map(_manifest_entry, EXPORTED_OBJECTS)))
    return sizes_df.select(*FOLDER_KEY, files.alias("files"), "total_size_mb")


def _size_mb(name: str) -> Column:
    return (F.max(when(col("name") == name, col("hundredths"))) / 100).alias(name)


def _manifest_entry(name: str) -> Column:
    """Return the manifest entry for one object, or null if the folder has no size for it."""
    entry = struct(
        lit(name).alias("name"),
        lit(EXPORTED_OBJECTS[name]).alias("description"),
        concat_ws("/", *FOLDER_KEY, concat(lit(f"{name}."), "file_format")).alias(
            "file"
        ),
        col(name).alias("size_mb"),
    )
    return when(isnotnull(name), entry)


def build_export_manifest(folders_df: DataFrame) -> DataFrame:
    """Flatten :func:`group_export_folders` output into exported objects, their sizes and missing objects."""
    return folders_df.select(
        *FOLDER_KEY,
        col("files.name").alias("objects"),
        col("files.size_mb").alias("sizes_mb"),
        array_except(lit(list(EXPORTED_OBJECTS)), col("files.name")).alias(
            "missing_objects"
        ),
        "total_size_mb",
    )
