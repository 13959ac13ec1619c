"""Call the archive API from executors. This is the only step in the history jobs that runs Python in its tasks."""

import http.client
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteomart.retry import DEFAULT_POLICY, RATE_LIMITED, SERVER_ERRORS, RetryPolicy
from meteomart.schema import ATTEMPT_SCHEMA, DAILY_LABELS, HOURLY_LABELS, REQUEST_KEY

# The public API endpoint, the time zone of its local timestamps and the units stated in the CSV labels.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
TIME_ZONE = "Asia/Ho_Chi_Minh"
UNITS = {"pressure_unit": "hPa", "temperature_unit": "celsius", "wind_speed_unit": "ms"}

Request = Mapping[str, Any]

# Takes a request and the attempt number. Returns the HTTP status (None if there was no response) and the body.
Transport = Callable[[Request, int], tuple[int | None, str | None]]

_ATTEMPT_SCHEMA_WITHOUT_ID = StructType(
    [field for field in ATTEMPT_SCHEMA if field.name != "response_id"]
)


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport that requests all hourly and daily fields for one block from the archive API."""

    url: str = ARCHIVE_URL
    time_zone: str = TIME_ZONE
    timeout_seconds: float = 120

    def address(self, request: Request) -> str:
        query = {
            "latitude": request["lat"],
            "longitude": request["lon"],
            "start_date": request["block_start"].isoformat(),
            "end_date": request["block_end"].isoformat(),
            "hourly": ",".join(HOURLY_LABELS),
            "daily": ",".join(DAILY_LABELS),
            "timezone": self.time_zone,
            **UNITS,
        }
        return f"{self.url}?{urllib.parse.urlencode(query)}"

    def __call__(self, request: Request, attempt: int) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(
                self.address(request), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)
        except (OSError, http.client.HTTPException) as error:
            return None, str(error)


@dataclass(frozen=True)
class ArchiveClient:
    """Archive API client. The rate limit is cluster-wide, so it is divided among the ``workers`` tasks."""

    transport: Transport = HttpTransport()
    policy: RetryPolicy = DEFAULT_POLICY
    workers: int = 4
    requests_per_minute: float = 8
    stop_when_exhausted: bool = True
    sleep: Callable[[float], None] = time.sleep

    def attempts(self, request: Request) -> Iterator[dict[str, Any]]:
        """Send ``request`` until the status is non-retryable or retries run out, yielding a log row per attempt."""
        backoff_steps = self.policy.wait_steps()
        # Add jitter to the initial delay so that workers do not send requests in bursts.
        delay = random.uniform(0.5, 1.5) * 60 * self.workers / self.requests_per_minute
        for attempt in range(1, self.policy.max_attempts + 1):
            self.sleep(delay)
            status, body = self.transport(request, attempt)
            now = datetime.now(ZoneInfo(TIME_ZONE)).replace(tzinfo=None)
            yield {**request, "received_at": now, "http_status": status, "body": body}
            if status not in backoff_steps:
                return
            jitter = (
                random.uniform(0, self.policy.rate_limit_jitter)
                if status == RATE_LIMITED
                else 0
            )
            delay = backoff_steps[status] * attempt + jitter


def fetch_blocks(
    requests: DataFrame, client: ArchiveClient, first_id: int = 1
) -> DataFrame:
    """Send each request to the archive API and return the attempt log. Write it before reuse to avoid refetching.

    ``requests`` has ``run_date``, ``province_name``, ``lat``, ``lon``, ``block_start`` and ``block_end``.

    With ``client.stop_when_exhausted``, exhausting a request's retries skips the rest of its province, or stops the
    whole task if the cause was rate limiting or a network error. In this mode, one task fetches a province's blocks
    (about one per year) in date order, so no block is fetched before all earlier ones have been attempted.
    """
    partition_columns = ["province_name"] if client.stop_when_exhausted else REQUEST_KEY
    arrow_schema = to_arrow_schema(_ATTEMPT_SCHEMA_WITHOUT_ID)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failed_province = None
        for request in (request for batch in batches for request in batch.to_pylist()):
            if request["province_name"] == failed_province:
                continue
            attempts = list(client.attempts(request))
            yield pa.RecordBatch.from_pylist(attempts, schema=arrow_schema)
            last_status = attempts[-1]["http_status"]
            if client.stop_when_exhausted and last_status in (None, RATE_LIMITED):
                return
            if client.stop_when_exhausted and last_status in SERVER_ERRORS:
                failed_province = request["province_name"]

    return (
        requests.repartitionByRange(client.workers, *partition_columns)
        .sortWithinPartitions("province_name", "block_start")
        .mapInArrow(fetch_partition, _ATTEMPT_SCHEMA_WITHOUT_ID)
        .select((monotonically_increasing_id() + first_id).alias("response_id"), "*")
    )


def was_rate_limited_or_unreachable(attempts: DataFrame) -> bool:
    """Return whether any request in a single :func:`fetch_blocks` run ended in a rate limit or connection error."""
    final_statuses = attempts.groupBy(*REQUEST_KEY).agg(
        max_by("http_status", "response_id").alias("status")
    )
    return not final_statuses.where(
        isnull("status") | (col("status") == RATE_LIMITED)
    ).isEmpty()
