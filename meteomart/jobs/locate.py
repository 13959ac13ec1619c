"""Geocode and persist locations. Each version contains ``locations`` and unmatched ``misses`` as labelled CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from meteomart import storage
from meteomart.operators.locations import add_locations, geocode_names
from meteomart.schema import LOCATION_SCHEMA
from meteomart.session import run_concurrently
from meteomart.sinks.labelled_csv import write_labelled_csv
from meteomart.sources.labelled_csv import read_locations


def read_saved_locations(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the latest locations from ``root``, a versioned folder or single CSV file. Return ``None`` if absent."""
    if storage.is_file(spark, root):
        return read_locations(spark, root)
    folder = storage.latest_version(spark, root)
    return read_locations(spark, f"{folder}/locations") if folder else None


def ensure_locations(names: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Return the saved locations, geocoding and saving ``names`` first if none exist."""
    spark = names.sparkSession
    saved_locations = read_saved_locations(spark, root)
    if saved_locations is not None:
        return saved_locations
    _save_locations(storage.materialize(geocode_names(names, gazetteer)), root)
    return read_saved_locations(spark, root)


def extend_locations(
    saved_locations: DataFrame, names: DataFrame, gazetteer: DataFrame, root: str
) -> DataFrame:
    """Write ``saved_locations`` plus newly geocoded places as a new version, and return every place's status."""
    places = storage.materialize(add_locations(saved_locations, names, gazetteer))
    _save_locations(places, root)
    return places


def _save_locations(places: DataFrame, root: str) -> None:
    spark = places.sparkSession
    if storage.is_file(spark, root):
        raise NotADirectoryError(
            f"{root} is a file; new versions of the locations need a folder"
        )
    folder = storage.next_version(spark, root)
    is_unmatched = isnull("lat")
    matched = places.filter(~is_unmatched).select(*LOCATION_SCHEMA.names)
    unmatched = places.filter(is_unmatched).select("province_name")
    run_concurrently(
        spark,
        lambda: write_labelled_csv(matched, f"{folder}/locations", multiline=True),
        lambda: write_labelled_csv(unmatched, f"{folder}/misses", multiline=True),
    )
    storage.mark_complete(spark, folder)
