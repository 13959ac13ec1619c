"""Row-level cleaning, filtering and sorting of the hourly history."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, greatest

from meteomart.functions.columns import quoted_col, evaluate_once
from meteomart.functions.measures import is_present, null_if_nan
from meteomart.functions.times import parse_timestamp
from meteomart.schema import HOURLY_LABELS

MissingValueStrategy = Literal["zero", "skip"]


def parse_times(history: DataFrame) -> DataFrame:
    """Parse a string ``observed_at`` column as a timestamp. Invalid values become null."""
    if dict(history.dtypes)["observed_at"] != "string":
        return history
    return history.withColumn(
        "observed_at", evaluate_once(parse_timestamp(col("observed_at")))
    )


def drop_invalid_timestamps(
    history: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Parse ``observed_at`` and drop rows where it is null or invalid.

    If given, ``observation`` collects ``rows_read`` and ``rows_dropped`` on the first action, without an extra scan.
    """
    parsed = parse_times(history)
    is_invalid = col("observed_at").isNull()
    if observation is not None:
        parsed = parsed.observe(
            observation,
            count("*").alias("rows_read"),
            count_if(is_invalid).alias("rows_dropped"),
        )
    return parsed.filter(~is_invalid)


def has_reading() -> Column:
    """Return whether a row has any hourly value. The archive returns blank rows for hours not yet available."""
    return greatest(*(is_present(col(name)) for name in HOURLY_LABELS))


def nan_to_null(history: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, data_type in history.dtypes if data_type in ("double", "float")
    ]
    return history.withColumns(
        {name: null_if_nan(quoted_col(name)) for name in float_columns}
    )


def fill_numeric_zero(history: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column. String columns are unchanged."""
    return history.na.fill(0)


def clean_history(
    history: DataFrame,
    missing: MissingValueStrategy = "zero",
    observation: Observation | None = None,
) -> DataFrame:
    """Drop invalid timestamps and handle missing values for the mart.

    Duplicate rows are retained, and sorting is left to the writers. With ``missing="zero"``, missing readings become 0,
    so the mean of 20 and null is 10. With ``"skip"``, they stay null and aggregates ignore them.
    """
    strategies = {"zero": fill_numeric_zero, "skip": nan_to_null}
    if missing not in strategies:
        raise ValueError(f"missing must be 'zero' or 'skip', not {missing!r}")
    return strategies[missing](drop_invalid_timestamps(history, observation))


def filter_province(history: DataFrame, province_name: str | Column) -> DataFrame:
    """Filter to one province by exact name. The predicate is pushed down to the Parquet scan."""
    return history.filter(col("province_name") == province_name)


def sort_history(history: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by province, then by time, with nulls last. Range partitioning splits a large province across tasks."""
    return history.orderBy(
        asc_nulls_last("province_name"), asc_nulls_last("observed_at"), *tie_breakers
    )


def sample_rows(
    history: DataFrame, arrival_column: str, num_rows: int = 100
) -> DataFrame:
    """Return the first ``num_rows`` rows in arrival order. A per-partition top-k avoids a full sort."""
    return history.orderBy(arrival_column).limit(num_rows)
