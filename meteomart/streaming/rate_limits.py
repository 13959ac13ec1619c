"""Counts of the collector's API calls per 15-minute period, for detecting archive throttling and failures.

Calls may be logged twice or arrive arbitrarily late, and none may be dropped. That rules out a watermark, and
without one the state store would grow without bound. Instead, the monitor appends calls to ``ledger``, a narrow
Parquet table partitioned by day. Each micro-batch recomputes only the affected periods, so its cost does not grow
with the age of the stream. The ``periods`` table holds one current row per period and is also partitioned by day.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    lit,
    minute,
)
from pyspark.sql.types import StructType

from meteomart import storage
from meteomart.functions.times import date_key, epoch_hour, period_start
from meteomart.retry import RATE_LIMITED, SERVER_ERRORS, SUCCESS
from meteomart.schema import REQUEST_KEY
from meteomart.streaming.log_stream import process_new_attempts

PERIOD_MINUTES = 15

# Deduplication key: log rows that match on all of these columns represent the same call.
CALL_KEY = (*REQUEST_KEY, "received_at", "http_status")

_STORED_PERIODS_SCHEMA = (
    "period_start timestamp_ntz, calls long, succeeded long, rate_limited long, server_errors long, "
    "connection_errors long, refused long, rate_limited_pct double"
)


def count_calls(attempts: DataFrame) -> DataFrame:
    """Count the distinct calls in ``attempts`` by period and response status category."""
    status = col("http_status")
    status_conditions = {
        "succeeded": status == SUCCESS,
        "rate_limited": status == RATE_LIMITED,
        "server_errors": status.isin(*SERVER_ERRORS),
        "connection_errors": status.isNull(),
        "refused": ~status.isin(SUCCESS, RATE_LIMITED, *SERVER_ERRORS),
    }
    return (
        attempts.select(*CALL_KEY)
        .distinct()
        .groupBy(period_start(col("received_at"), PERIOD_MINUTES).alias("period_start"))
        .agg(
            count("*").alias("calls"),
            *(count_if(cond).alias(name) for name, cond in status_conditions.items()),
        )
        .withColumn("rate_limited_pct", lit(100.0) * col("rate_limited") / col("calls"))
    )


def _period_number(timestamp: Column) -> Column:
    """Return the period index since the epoch. Spark can skip Parquet row groups on integers but not TIMESTAMP_NTZ."""
    return floor(
        (epoch_hour(timestamp).cast("long") * 60 + minute(timestamp)) / PERIOD_MINUTES
    )


@dataclass(frozen=True)
class RateLimitMonitor:
    """Rate limit monitor that stores its checkpoint and its ``ledger`` and ``periods`` tables under ``folder``."""

    spark: SparkSession
    folder: str

    def catch_up(self, log_folder: str, max_files_per_batch: int | None = None) -> None:
        """Update the ``periods`` table from new log files, resuming from the checkpoint."""
        checkpoint = f"{self.folder}/checkpoint"
        process_new_attempts(
            self.spark,
            log_folder,
            checkpoint,
            self.record,
            CALL_KEY,
            max_files_per_batch,
        )

    def record(self, attempts: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger and upsert the counts for the affected periods.

        Counts are recomputed from the deduplicated ledger, so the update is idempotent. Each affected day partition
        is replaced, and the old one is moved to ``superseded``. If a failure between the two moves leaves a
        partition missing, the replayed batch recomputes that entire day.
        """
        received_at = col("received_at")
        observation = Observation()
        calls = attempts.select(
            *CALL_KEY,
            _period_number(received_at).alias("period"),
            date_key(received_at).alias("day"),
        )
        metrics = collect_set(col("day").cast("string")).alias("days"), collect_set(
            "period"
        ).alias("periods")
        storage.create_append_writer(calls.observe(observation, *metrics)).parquet(
            f"{self.folder}/ledger", partitionBy="day"
        )
        days = {f"day={day}" for day in observation.get["days"]}
        periods = ",".join(map(str, observation.get["periods"]))
        if not days:
            return

        existing_days = {
            day
            for day in days
            if storage.exists(self.spark, f"{self.folder}/periods/{day}")
        }
        is_affected = expr(f"period IN ({periods})")
        ledger_schema = calls.drop("day").schema
        affected_calls = self._read_days("ledger", existing_days, ledger_schema).filter(
            is_affected
        )
        unchanged_counts = (
            self._read_days("periods", existing_days, _STORED_PERIODS_SCHEMA)
            .withColumn("period", _period_number(col("period_start")))
            .filter(~is_affected)
            .drop("period")
        )
        new_day_calls = self._read_days("ledger", days - existing_days, ledger_schema)
        counts = count_calls(affected_calls.union(new_day_calls)).union(
            unchanged_counts
        )

        swap_folder = f"{self.folder}/superseded/batch_{batch_id}_{uuid.uuid4().hex}"
        partitioned_counts = counts.withColumn(
            "day", date_key(col("period_start"))
        ).repartition("day")
        partitioned_counts.write.parquet(f"{swap_folder}/_new", partitionBy="day")
        for day in days:
            if day in existing_days:
                storage.move(
                    self.spark, f"{self.folder}/periods/{day}", f"{swap_folder}/{day}"
                )
            storage.move(
                self.spark, f"{swap_folder}/_new/{day}", f"{self.folder}/periods/{day}"
            )

    def periods(self) -> DataFrame:
        """Read the stored call counts per period."""
        return storage.read_or_empty(
            self.spark, f"{self.folder}/periods", _STORED_PERIODS_SCHEMA
        ).drop("day")

    def _read_days(
        self, table: str, days: set[str], schema: StructType | str
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{table}/{day}" for day in days)
        )
