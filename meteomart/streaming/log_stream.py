"""Incremental processing of attempt log files with an ``availableNow`` trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meteomart import storage
from meteomart.schema import ATTEMPT_SCHEMA


def process_new_attempts(
    spark: SparkSession,
    log_folder: str,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    columns: Sequence[str] = tuple(ATTEMPT_SCHEMA.names),
    max_files_per_batch: int | None = None,
) -> None:
    """Process all log files not yet recorded in ``checkpoint`` with ``handle_batch``, blocking until done.

    An interrupted micro-batch is replayed with the same rows and batch ID, so the handler must be
    idempotent.
    """
    if not storage.exists(spark, log_folder):
        return
    schema = StructType([ATTEMPT_SCHEMA[name] for name in columns])
    # By default, Spark ignores files over a week older than the newest one, which could skip restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    (
        reader.parquet(log_folder)
        .writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
