"""Mart store: the cleaned history and the star schema, stored as Parquet tables in one folder per version.

A mart refreshed incrementally from a history store keeps its facts outside the version folders, partitioned by year,
so that versions can share unchanged partitions. Each version lists the year partitions it references.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from meteomart import storage
from meteomart.operators.cleaning import MissingValueStrategy, clean_history
from meteomart.operators.merge import filter_new_rows
from meteomart.operators.star import (
    DAILY_MEASURES,
    FACT_COLUMNS,
    Star,
    aggregate_days,
    attach_location_id,
    build_star,
    date_dim,
    location_dim,
    mart_statistics,
)
from meteomart.operators.views import build_mart_objects
from meteomart.schema import HISTORY_COLUMNS, HISTORY_KEY, HISTORY_SCHEMA
from meteomart.session import SORTED_SPLIT_BYTES, run_concurrently, limit_split_size
from meteomart.sinks.history_store import (
    partition_and_sort_by_year,
    read_history,
    scan_history,
    writes_per_year,
)

_CONFIG_FILE = "recipe.json"
_YEARS_FILE = "years.json"
_SHARED_FACTS_FOLDER = "fact_years"
STAR_SCHEMAS = {
    "location_dim": "location_id long, province_name string, record_count long",
    "date_dim": (
        "date_key date, year long, month long, day long, quarter long, week_number long, day_of_week long, "
        "season string"
    ),
    "weather_daily_facts": (
        "date_key date, province_name string, location_id long, "
        + "".join(f"{name} double, " for name in DAILY_MEASURES)
        + "weather_code int, record_count long"
    ),
}


@dataclass(frozen=True)
class MartConfig:
    """A mart's source history store and the options used to compute its facts."""

    history_path: str
    missing: MissingValueStrategy = "zero"
    float32: bool = False


@dataclass(frozen=True)
class FactPartition:
    """One year of facts: its folder relative to the mart root and its ``writes_per_year`` count at build time."""

    folder: str
    writes: int


def materialize_mart(
    cleaned_history: DataFrame,
    root: str,
    float32: bool = False,
    keep_existing: bool = False,
) -> str:
    """Build a new version of the mart at ``root`` from a cleaned history, and return its folder.

    The version becomes visible to readers only after all four tables are written. With ``keep_existing``,
    the build is skipped if a mart already exists.
    """
    spark = cleaned_history.sparkSession
    if keep_existing and (existing_version := storage.latest_version(spark, root)):
        return existing_version

    folder = storage.next_version(spark, root)
    with limit_split_size(spark, SORTED_SPLIT_BYTES):
        cleaned_history.select(*HISTORY_COLUMNS).sortWithinPartitions(
            *HISTORY_KEY
        ).write.parquet(f"{folder}/raw_weather")
    # Reading twelve Parquet columns back is cheaper than parsing the source a second time.
    star = build_star(aggregate_days(open_raw_weather(spark, folder), float32))
    _commit_version(star, folder, f"{folder}/weather_daily_facts")
    return folder


def refresh_mart(spark: SparkSession, recipe: MartConfig, root: str) -> str:
    """Incrementally refresh the mart at ``root`` from a history store, and return the current version's folder.

    Only changed year partitions are recomputed, normally one for a daily refresh. The other partitions are
    rewritten only if a new province name has shifted the location IDs. The history store itself serves as
    ``raw_weather`` and is not copied. A config change triggers a full rebuild.
    """
    write_counts = writes_per_year(spark, recipe.history_path)
    if not write_counts:
        raise ValueError("The history is empty, so there is no mart to build")
    previous = storage.latest_version(spark, root)
    partitions = (
        _read_fact_partitions(spark, previous)
        if previous and _read_mart_config(spark, previous) == recipe
        else {}
    )
    unchanged = {
        year: partition
        for year, partition in partitions.items()
        if write_counts.get(year) == partition.writes
    }
    if unchanged.keys() == partitions.keys() == write_counts.keys():
        return previous

    changed_history = scan_history(spark, recipe.history_path).filter(
        ~col("year").isin(list(unchanged))
    )
    facts_to_write = storage.store(
        aggregate_days(clean_history(changed_history, recipe.missing), recipe.float32)
    )
    all_facts = (
        _read_facts_for_years(spark, root, unchanged)
        .drop("location_id")
        .unionByName(facts_to_write)
    )
    locations = location_dim(all_facts)
    if unchanged and _ids_have_shifted(
        open_star(spark, previous).location_dim, locations
    ):
        unchanged, facts_to_write = {}, all_facts

    folder = storage.next_version(spark, root)
    facts_folder = (
        f"{_SHARED_FACTS_FOLDER}/{folder.rpartition('/')[2]}_{uuid.uuid4().hex[:8]}"
    )
    partitions = {
        year: FactPartition(f"{facts_folder}/year={year}", count)
        for year, count in write_counts.items()
    } | unchanged
    storage.write_text(spark, f"{folder}/{_CONFIG_FILE}", json.dumps(asdict(recipe)))
    storage.write_text(
        spark, f"{folder}/{_YEARS_FILE}", json.dumps(partitions, default=asdict)
    )
    facts = attach_location_id(facts_to_write, locations).select(*FACT_COLUMNS)
    _commit_version(
        Star(locations, date_dim(all_facts), facts), folder, f"{root}/{facts_folder}"
    )
    return folder


def _ids_have_shifted(old_locations: DataFrame, new_locations: DataFrame) -> bool:
    """Return whether any existing location ID changed. Null names are ignored because their facts have no ID."""
    named_locations = old_locations.filter(isnotnull("province_name"))
    return not filter_new_rows(
        named_locations, new_locations, ["province_name", "location_id"]
    ).isEmpty()


def _read_json(spark: SparkSession, path: str) -> dict:
    return (
        json.loads(storage.read_text(spark, path))
        if storage.exists(spark, path)
        else {}
    )


def _read_mart_config(spark: SparkSession, folder: str) -> MartConfig | None:
    fields = _read_json(spark, f"{folder}/{_CONFIG_FILE}")
    return MartConfig(**fields) if fields else None


def _read_fact_partitions(spark: SparkSession, folder: str) -> dict[int, FactPartition]:
    return {
        int(year): FactPartition(**fields)
        for year, fields in _read_json(spark, f"{folder}/{_YEARS_FILE}").items()
    }


def _get_mart_root(folder: str) -> str:
    return folder.rstrip("/").rpartition("/")[0]


def _read_facts_for_years(
    spark: SparkSession, root: str, years: dict[int, FactPartition]
) -> DataFrame:
    partition_paths = [f"{root}/{partition.folder}" for partition in years.values()]
    return spark.read.schema(STAR_SCHEMAS["weather_daily_facts"]).parquet(
        *partition_paths
    )


def _commit_version(star: Star, folder: str, facts_folder: str) -> None:
    spark = star.location_dim.sparkSession
    facts = partition_and_sort_by_year(
        star.weather_daily_facts, ["province_name", "date_key"]
    )
    run_concurrently(
        spark,
        lambda: star.location_dim.write.parquet(f"{folder}/location_dim"),
        lambda: star.date_dim.write.parquet(f"{folder}/date_dim"),
        lambda: facts.write.parquet(facts_folder, partitionBy="year"),
    )
    storage.mark_complete(spark, folder)


def current_mart(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed mart version at ``root``."""
    folder = storage.latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"No mart has been built at {root}")
    return folder


def open_raw_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned hourly rows. A mart backed by a history store returns its current rows, not a snapshot."""
    if config := _read_mart_config(spark, folder):
        return clean_history(read_history(spark, config.history_path), config.missing)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/raw_weather")


def open_star(spark: SparkSession, folder: str) -> Star:
    def read_table(name: str) -> DataFrame:
        return spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{folder}/{name}")

    partitions = _read_fact_partitions(spark, folder)
    facts = (
        _read_facts_for_years(spark, _get_mart_root(folder), partitions)
        if partitions
        else read_table("weather_daily_facts").drop("year")
    )
    return Star(read_table("location_dim"), read_table("date_dim"), facts)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the mart's four tables and three views as temporary views for ``spark.sql``."""
    objects = {
        "raw_weather": open_raw_weather(spark, folder),
        **build_mart_objects(open_star(spark, folder)),
    }
    for name, df in objects.items():
        df.createOrReplaceTempView(name)


def stored_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`mart_statistics` for a stored mart, plus its total file size in bytes and GiB."""
    shared_paths = (
        f"{_get_mart_root(folder)}/{partition.folder}"
        for partition in _read_fact_partitions(spark, folder).values()
    )
    size_bytes = sum(
        storage.size_in_bytes(spark, path) for path in (folder, *shared_paths)
    )
    size_columns = {
        "size_bytes": lit(size_bytes).cast("long"),
        "size_gb": lit(round(size_bytes / 2**30, 2)),
    }
    return mart_statistics(open_star(spark, folder).weather_daily_facts).withColumns(
        size_columns
    )
