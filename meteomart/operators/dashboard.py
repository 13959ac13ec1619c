"""Dashboard measures and key integrity checks for the data mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_and,
    col,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    max_by,
    when,
)

from meteomart.functions.measures import rainy_days, round_measure, zero_if_null
from meteomart.operators.merge import union_batches
from meteomart.operators.star import Star, attach_calendar


def latest_temperature(facts_df: DataFrame) -> DataFrame:
    """Return each province's latest date and that day's mean temperature."""
    return facts_df.groupBy("province_name").agg(
        F.max("date_key").alias("date_key"),
        max_by("avg_temp_c", "date_key").alias("avg_temp_c"),
    )


def dashboard_measures(facts_df: DataFrame) -> DataFrame:
    """Compute mean temperature, total rainfall and rainy days for each ``scope`` in a single pass.

    The scopes are ``province``, ``month`` and ``overall``. Columns outside a scope's grouping set are null.
    """
    rain = col("total_precipitation_mm")
    scope = (
        when(grouping("province_name") == 0, "province")
        .when(grouping("month") == 0, "month")
        .otherwise("overall")
    )
    return (
        attach_calendar(facts_df)
        .groupingSets(
            [["province_name"], ["year", "month"], []], "province_name", "year", "month"
        )
        .agg(
            scope.alias("scope"),
            count("*").alias("num_days"),
            round_measure(avg("avg_temp_c")).alias("avg_temperature"),
            round_measure(F.sum(rain)).alias("total_precipitation"),
            rainy_days(rain).alias("rainy_days"),
        )
    )


def check_star_keys(star: Star) -> DataFrame:
    """Count violations of each key constraint in the star schema, since Parquet does not enforce them.

    ``primary`` key violations are duplicates after the first occurrence and rows with a null key column. ``foreign``
    key violations are fact rows with no matching dimension row, which a filtered dashboard would drop.
    """
    facts_df = star.weather_daily_facts
    return union_batches(
        _check_primary_key("location_dim", star.location_dim, ["location_id"]),
        _check_primary_key("location_dim", star.location_dim, ["province_name"]),
        _check_primary_key("date_dim", star.date_dim, ["date_key"]),
        _check_primary_key(
            "weather_daily_facts", facts_df, ["date_key", "province_name"]
        ),
        _check_foreign_key(facts_df, star.date_dim, "date_key"),
        _check_foreign_key(facts_df, star.location_dim, "province_name"),
    )


def _check_primary_key(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    has_null = array_contains(array(*(isnull(column) for column in key)), True)
    allowed_count = when(has_null, 0).otherwise(1)
    return _violations(
        df.groupBy(*key).agg((count("*") - allowed_count).alias("count")),
        table_name,
        "primary",
        key,
    )


def _check_foreign_key(
    facts_df: DataFrame, dim_df: DataFrame, column: str
) -> DataFrame:
    # Union and aggregate both sides instead of joining, to avoid skew from hot or null keys.
    tagged_df = union_batches(
        facts_df.select(column, lit(True).alias("is_fact")),
        dim_df.select(column, lit(False).alias("is_fact")),
    )
    orphan_counts_df = tagged_df.groupBy(column).agg(
        when(bool_and("is_fact") | isnull(column), count_if("is_fact")).alias("count")
    )
    return _violations(orphan_counts_df, "weather_daily_facts", "foreign", [column])


def _violations(
    counts_df: DataFrame, table_name: str, key_kind: str, key: Sequence[str]
) -> DataFrame:
    return counts_df.agg(
        lit(table_name).alias("table_name"),
        lit(key_kind).alias("key_kind"),
        lit(", ".join(key)).alias("key_columns"),
        zero_if_null(F.sum("count")).alias("violations"),
    )
