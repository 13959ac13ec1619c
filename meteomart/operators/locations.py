"""Geocode place names using a gazetteer with one row per ``query_text``.

Names are deduplicated and matched exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, length, lit, when

from meteomart.functions.measures import is_present, round_measure

COUNTRY = "Vietnam"
COORDINATE_DECIMALS = 4


def geocode_names(
    names_df: DataFrame, gazetteer_df: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """Return each distinct name with the coordinates for ``"<name>, <country>"``, or nulls if there is no match."""
    suffix = f", {country}"
    query = col("query_text")
    # Strip the suffix on the gazetteer side so the join can reuse the shuffle that deduplicates the names.
    lookup_df = gazetteer_df.filter(
        query.endswith(suffix) & is_present(col("lat")) & is_present(col("lon"))
    ).select(
        left(query, length(query) - len(suffix)).alias("province_name"), "lat", "lon"
    )
    return (
        names_df.select("province_name")
        .distinct()
        .join(lookup_df, "province_name", "left")
        .withColumns(
            {
                axis: round_measure(col(axis), COORDINATE_DECIMALS)
                for axis in ("lat", "lon")
            }
        )
    )


def resolve_locations(
    names_df: DataFrame, gazetteer_df: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """Return the names found in the gazetteer, with their coordinates."""
    return geocode_names(names_df, gazetteer_df, country).filter(col("lat").isNotNull())


def unresolved_names(
    names_df: DataFrame, gazetteer_df: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """Return the names that :func:`resolve_locations` cannot match."""
    return (
        geocode_names(names_df, gazetteer_df, country)
        .filter(col("lat").isNull())
        .select("province_name")
    )


def add_locations(
    saved_df: DataFrame,
    names_df: DataFrame,
    gazetteer_df: DataFrame,
    country: str = COUNTRY,
) -> DataFrame:
    """Return all saved and requested locations with a ``status`` of ``saved``, ``added`` or ``not_found``.

    Saved coordinates are never updated from the gazetteer, because that would mix readings from two different
    points in one history.
    """
    new_names_df = (
        names_df.select("province_name")
        .distinct()
        .join(saved_df, "province_name", "left_anti")
    )
    status = when(col("lat").isNull(), "not_found").otherwise("added")
    new_locations_df = geocode_names(new_names_df, gazetteer_df, country).withColumn(
        "status", status
    )
    return saved_df.select(
        "province_name", "lat", "lon", lit("saved").alias("status")
    ).unionByName(new_locations_df)
