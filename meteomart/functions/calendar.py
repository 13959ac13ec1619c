"""Column expressions for date parts and seasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    dayofweek,
    quarter,
    weekofyear,
    when,
    year,
)

Seasons = Mapping[str, Sequence[int]]

# Vietnam's rainy, dry and transitional seasons and their months.
SEASONS: Seasons = {
    "Mưa": (5, 6, 7, 8, 9),
    "Khô": (11, 12, 1, 2),
    "Chuyển tiếp": (3, 4, 10),
}


def season(month: Column, seasons: Seasons = SEASONS) -> Column:
    return coalesce(
        *(when(month.isin(*months), name) for name, months in seasons.items())
    )


def date_attributes(date_col: Column, seasons: Seasons = SEASONS) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name.

    ``week_number`` is the ISO week although ``year`` is the calendar year, and Sunday is day 0.
    """
    raw_parts = {
        "year": year(date_col),
        "month": F.month(date_col),
        "day": dayofmonth(date_col),
        "quarter": quarter(date_col),
        "week_number": weekofyear(date_col),
        "day_of_week": dayofweek(date_col) - 1,
    }
    date_parts = {name: part.cast("long") for name, part in raw_parts.items()}
    return {**date_parts, "season": season(F.month(date_col), seasons)}
