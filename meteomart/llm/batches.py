"""Limit the size of the Arrow batches that transfer text to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured. This does not affect results.

    A task holds several copies of a batch (input, output and in transit), all outside the JVM heap. At
    Spark's default of 64 MiB, that adds up to several hundred megabytes per core.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
