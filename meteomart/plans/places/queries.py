"""Queries on place names and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from meteomart.jobs import locate
from meteomart.operators import locations, neighbours
from meteomart.sources.tables import read_table
from meteomart.storage import scratch_folder


def _read_names_and_gazetteer(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "place_names"), read_table(
        spark, tables, "gazetteer"
    )


def resolve_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Geocode the place names, save the coordinates and unresolved names, and read the coordinates back."""
    return locate.ensure_locations(
        *_read_names_and_gazetteer(spark, tables), scratch_folder(spark, "locations")
    )


def unresolved_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return the place names that have no coordinates in the gazetteer."""
    return locations.unresolved_names(*_read_names_and_gazetteer(spark, tables))


def add_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Add the listed places to the existing locations, save the result, and return each place's status."""
    existing_locations = read_table(spark, tables, "locations")
    names, gazetteer = _read_names_and_gazetteer(spark, tables)
    return locate.extend_locations(
        existing_locations, names, gazetteer, scratch_folder(spark, "locations")
    )


def nearest_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Find each province's three nearest neighbours, for cross-checks and imputation."""
    return neighbours.nearest_locations(read_table(spark, tables, "locations"))
