"""Run data quality checks on a collector's history and attempt log, and write the results as tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meteomart import storage
from meteomart.operators import gaps, quality
from meteomart.operators.climate import aggregate_daily_readings
from meteomart.operators.responses import with_verdict
from meteomart.session import run_concurrently


def findings(
    history: DataFrame, attempts: DataFrame, locations: DataFrame
) -> dict[str, DataFrame]:
    """Return data quality findings for a deduplicated history and its attempt log, keyed by check name."""
    daily_readings = storage.materialize(aggregate_daily_readings(history))
    # Include all successful responses, not just each request's final one: a same-day rerun also stores its data.
    ok_responses = with_verdict(attempts).filter(col("verdict") == "ok")
    return {
        "history_gaps": gaps.history_gaps(daily_readings),
        "incomplete_answers": gaps.incomplete_answers(ok_responses),
        "impossible_readings": quality.impossible_readings(history),
        "daily_field_mismatches": quality.daily_field_mismatches(history),
        "neighbour_outliers": quality.neighbour_deviations(
            locations, daily_readings
        ).filter("is_outlier"),
        "respelled_provinces": quality.respelled_provinces(locations, history),
        "zero_fill_bias": quality.zero_fill_bias(history),
    }


def check_history(
    history: DataFrame, attempts: DataFrame, locations: DataFrame, folder: str
) -> dict[str, int]:
    """Write each check's :func:`findings` as a Parquet table in the new ``folder``, and return their row counts."""
    spark = history.sparkSession
    if history.isEmpty():
        raise ValueError("There is no history to check")

    def save(name: str, df: DataFrame) -> tuple[str, int]:
        df.write.parquet(f"{folder}/{name}")
        return name, spark.read.schema(df.schema).parquet(f"{folder}/{name}").count()

    counts = run_concurrently(
        spark,
        *(
            partial(save, *check)
            for check in findings(history, attempts, locations).items()
        ),
    )
    storage.mark_complete(spark, folder)
    return dict(counts)
