"""Build the mart from uploaded history, falling back to CSV."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from meteomart.operators.cleaning import (
    MissingValueStrategy,
    clean_history,
    drop_invalid_timestamps,
)
from meteomart.sinks.mart_store import materialize_mart
from meteomart.sources.labelled_csv import read_history_csv
from meteomart.sources.uploads import UPLOAD_ORDER, read_uploaded_history

log = logging.getLogger(__name__)


def read_history_with_fallback(
    spark: SparkSession, bucket: str | None, csv_path: str, allow_partial: bool = False
) -> DataFrame:
    """Read the history uploaded to ``bucket``, falling back to the CSV at ``csv_path`` if there is none."""
    if bucket:
        history = read_uploaded_history(spark, bucket, allow_partial)
        if history is not None:
            return history.drop(*UPLOAD_ORDER)
        log.warning(
            "%s has no readable upload with rows; reading %s instead", bucket, csv_path
        )
    return read_history_csv(spark, csv_path)


def build_mart(
    history: DataFrame,
    root: str,
    missing: MissingValueStrategy = "zero",
    float32: bool = False,
) -> str:
    """Clean the history, write it with its star schema as a new mart version, and return the version's path."""
    if drop_invalid_timestamps(history).isEmpty():
        raise ValueError(
            "The history is empty or has no valid time, so there is no mart to build"
        )
    cleaning_metrics = Observation()
    folder = materialize_mart(
        clean_history(history, missing, cleaning_metrics), root, float32
    )
    log.info(
        "Dropped %(rows_dropped)d of %(rows_read)d rows for an invalid time",
        cleaning_metrics.get,
    )
    return folder
