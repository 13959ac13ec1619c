"""Incremental ingestion of the attempt log into the history table."""

from pyspark.sql import DataFrame, SparkSession

from meteomart import storage
from meteomart.operators.outcomes import FETCH_ORDER, decode_committed_rows
from meteomart.retry import DEFAULT_POLICY, RetryPolicy
from meteomart.sinks.history_store import append_history
from meteomart.streaming.log_stream import process_new_attempts


def ingest_available(
    spark: SparkSession,
    log_folder: str,
    history_path: str,
    checkpoint: str,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> None:
    """Append the committable blocks of all newly logged runs to the history table.

    Whether a block can be committed depends on the other blocks for its province in the same run, so those must
    be logged in a single write, and all new files are processed as one batch. Runs are identified by date, so call
    this between two runs on the same date. Otherwise, the second run's attempts count as extra attempts of the first.

    No watermark is used: a new province backfills decades of data, which would be dropped as late. Replaying a
    batch is idempotent, because only hours missing from the history are appended.
    """

    def write_batch(attempts: DataFrame, _batch_id: int) -> None:
        with storage.temporary_folder(spark, "batch") as temp_folder:
            append_history(
                storage.store(decode_committed_rows(attempts, policy), temp_folder),
                history_path,
                FETCH_ORDER,
            )

    process_new_attempts(spark, log_folder, checkpoint, write_batch)
