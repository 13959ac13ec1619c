"""Incrementally load the history through yesterday. Runs can be interrupted and resumed at any point."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from meteomart import storage
from meteomart.operators.backlog import (
    BLOCK_DAYS,
    FIRST_DATE,
    missing_date_blocks,
    with_resume_dates,
)
from meteomart.operators.cleaning import sort_history
from meteomart.operators.gaps import plan_backfill_blocks
from meteomart.operators.merge import union_batches
from meteomart.operators.outcomes import (
    FETCH_ORDER,
    collector_run_report,
    fetch_outcomes,
    decode_fetched_rows,
)
from meteomart.schema import ATTEMPT_SCHEMA, REQUEST_KEY
from meteomart.sinks.history_store import (
    append_history,
    append_expensive_batch,
    fill_blank_hours,
    read_history,
)
from meteomart.sinks.labelled_csv import write_labelled_csv
from meteomart.sources.archive import (
    ArchiveClient,
    fetch_blocks,
    was_rate_limited_or_unreachable,
)
from meteomart.sources.labelled_csv import read_history_csv
from meteomart.sources.uploads import UPLOAD_ORDER, read_uploaded_history
from meteomart.streaming.ingest import ingest_available
from meteomart.streaming.rate_limits import RateLimitMonitor

# Outcome of a planned request that was never sent because an earlier request aborted its province or the run.
ABANDONED = "abandoned"


def summarize_run(outcomes: DataFrame, run_date: date) -> dict[str, Any]:
    """Return a run's ``collector_run_report``, plus counts of abandoned requests and affected provinces."""
    is_abandoned = col("outcome") == ABANDONED
    report_row = collector_run_report(outcomes.filter(~is_abandoned)).first()
    abandoned_counts = outcomes.filter(is_abandoned).agg(
        count("*").alias("abandoned_requests"),
        count_distinct("province_name").alias("abandoned_provinces"),
    )
    report = (
        report_row.asDict()
        if report_row
        else {"run_date": run_date, "requests": 0, "is_complete": True}
    )
    return report | abandoned_counts.first().asDict()


@dataclass(frozen=True)
class Collector:
    """Weather data collector that stores its history, attempt log and ingestion checkpoint under ``folder``."""

    spark: SparkSession
    folder: str
    client: ArchiveClient = ArchiveClient()
    requests_per_task: int = 25

    @property
    def history_path(self) -> str:
        return f"{self.folder}/history"

    @property
    def log_folder(self) -> str:
        return f"{self.folder}/attempts"

    def history(self) -> DataFrame:
        return read_history(self.spark, self.history_path)

    def attempts(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self.log_folder, ATTEMPT_SCHEMA)

    def collect(
        self,
        locations: DataFrame,
        as_of: date,
        first_date: date = FIRST_DATE,
        block_days: int = BLOCK_DAYS,
    ) -> DataFrame:
        """Fetch each location's new data through the day before ``as_of``; return every planned request's outcome."""
        self._ingest()
        resume_dates = with_resume_dates(locations, self.history(), first_date)
        return self._fetch(missing_date_blocks(resume_dates, as_of, block_days), as_of)

    def repair(
        self,
        locations: DataFrame,
        run_date: date,
        first_date: date = FIRST_DATE,
        block_days: int = BLOCK_DAYS,
    ) -> DataFrame:
        """Backfill earlier days with missing or blank hourly records, which :meth:`collect` does not revisit."""
        self._ingest()
        outcomes = self._fetch(
            plan_backfill_blocks(locations, self.history(), first_date, block_days),
            run_date,
        )
        with storage.temporary_folder(self.spark, "repair") as temp_folder:
            rows = storage.store(
                decode_fetched_rows(
                    self.attempts().filter(col("run_date") == run_date), outcomes
                ),
                temp_folder,
            )
            # Ingestion skips blocks after a failed one, but appending below the high-water mark cannot mask a gap.
            append_history(rows, self.history_path, FETCH_ORDER)
            fill_blank_hours(rows, self.history_path, FETCH_ORDER)
        return outcomes

    def call_periods(self) -> DataFrame:
        """Update the rate-limit monitor from the attempt log and return call counts per 15-minute window."""
        monitor = RateLimitMonitor(self.spark, f"{self.folder}/monitor")
        monitor.catch_up(self.log_folder)
        return monitor.periods()

    def import_csv(self, path: str) -> None:
        """Import hourly records from an existing history CSV so that collection resumes where it ends."""
        append_expensive_batch(
            read_history_csv(self.spark, path, with_arrival=True),
            self.history_path,
            ["arrival"],
        )

    def restore(self, bucket: str) -> None:
        """Restore history from a bucket's latest upload. It must be complete, as collection does not backfill."""
        uploaded_history = read_uploaded_history(self.spark, bucket)
        if uploaded_history is None:
            raise FileNotFoundError(f"{bucket} has no readable upload with rows")
        append_expensive_batch(uploaded_history, self.history_path, UPLOAD_ORDER)

    def publish_csv(self, root: str) -> str:
        """Write the sorted history as a new labelled CSV version under ``root`` and return its path."""
        history = self.history()
        if history.isEmpty():
            raise ValueError(f"There is no history at {self.history_path} to publish")
        folder = storage.next_version(self.spark, root)
        write_labelled_csv(sort_history(history), folder)
        return folder

    def _fetch(self, blocks: DataFrame, run_date: date) -> DataFrame:
        """Fetch in batches of whole provinces, logging each batch before starting the next.

        A rate-limited backfill takes hours. Persisting each batch means a lost executor or killed run repeats at
        most one batch of API calls, and downstream steps cannot trigger them again. Unsent requests are returned
        as ``abandoned`` and appended to the ``abandoned`` table.
        """
        requests = storage.materialize(blocks.withColumn("run_date", lit(run_date)))
        run_start_id = batch_start_id = _next_response_id(self.attempts(), 1)
        for batch in self._waves(requests):
            with storage.temporary_folder(self.spark, "wave") as temp_folder:
                attempts = storage.store(
                    fetch_blocks(batch, self.client, batch_start_id), temp_folder
                )
                storage.create_append_writer(attempts).parquet(self.log_folder)
                if self.client.stop_when_exhausted and was_rate_limited_or_unreachable(
                    attempts
                ):
                    break
                batch_start_id = _next_response_id(attempts, batch_start_id)
        self._ingest()

        outcomes = fetch_outcomes(
            self.attempts().filter(col("response_id") >= run_start_id),
            self.client.policy,
        )
        outcomes = storage.materialize(outcomes)
        abandoned = requests.select(*REQUEST_KEY).join(
            outcomes, list(REQUEST_KEY), "left_anti"
        )
        storage.create_append_writer(abandoned).parquet(f"{self.folder}/{ABANDONED}")
        return union_batches(
            outcomes,
            abandoned.withColumns({"outcome": lit(ABANDONED), "attempts": lit(0)}),
        )

    def _waves(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield batches range-partitioned by province, with about ``requests_per_task`` requests per worker."""
        num_batches = math.ceil(
            requests.count() / (self.client.workers * self.requests_per_task)
        )
        if num_batches == 0:
            return
        partitioned_requests = requests.repartitionByRange(num_batches, "province_name")
        batched_requests = storage.store(
            partitioned_requests.withColumn("wave", spark_partition_id())
        )
        for batch_id in range(batched_requests.agg(F.max("wave")).first()[0] + 1):
            yield batched_requests.filter(col("wave") == batch_id)

    def _ingest(self) -> None:
        """Ingest logged responses. Also runs before planning to avoid refetching an interrupted run's data."""
        checkpoint = f"{self.folder}/ingest_checkpoint"
        ingest_available(
            self.spark,
            self.log_folder,
            self.history_path,
            checkpoint,
            self.client.policy,
        )


def _next_response_id(attempts: DataFrame, default_id: int) -> int:
    return attempts.agg(F.max("response_id") + 1).first()[0] or default_id
