"""Builders for small synthetic test inputs."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteomart.schema import ATTEMPT_SCHEMA, BUCKET_FILE_SCHEMA, RAW_HISTORY_SCHEMA


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples or dicts. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def raw_history(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a raw history from (province, time) or (province, time, extra columns) tuples in arrival order."""
    records = [
        {
            "row_id": row_id,
            "province_name": province,
            "observed_at": observed_at,
            **(rest[0] if rest else {}),
        }
        for row_id, (province, observed_at, *rest) in enumerate(rows)
    ]
    return table(spark, RAW_HISTORY_SCHEMA, records)


def temperature(value: float | None) -> dict:
    return {"temperature_2m": value}


def archive_response_body(start_date: date, end_date: date, value: float = 20.0) -> str:
    """Build a valid archive API response body with two hourly readings per day."""
    days = [
        str(start_date + timedelta(offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    hours = [f"{day}T{hour}:00" for day in days for hour in ("00", "12")]
    return json.dumps(
        {
            "hourly": {"time": hours, "temperature_2m": [value] * len(hours)},
            "daily": {"time": days, "weather_code": [61.0] * len(days)},
        }
    )


@dataclass(frozen=True)
class FakeArchive:
    """Fake archive API that returns the ``failures`` statuses for a (province, start day) in order, then succeeds."""

    failures: dict = field(default_factory=dict)

    def __call__(self, request, attempt):
        statuses = self.failures.get(
            (request["province_name"], request["block_start"].day), []
        )
        if attempt <= len(statuses):
            return statuses[attempt - 1], "try later"
        return 200, archive_response_body(request["block_start"], request["block_end"])


def attempt(
    status: int | None = 200, day: int = 1, province: str = "A", **others
) -> dict:
    """Build an attempt log row for one day in January 2024, including the response body on success."""
    block_date = date(2024, 1, day)
    return {
        "run_date": date(2024, 2, 1),
        "province_name": province,
        "lat": 10.0,
        "lon": 106.0,
        "block_start": block_date,
        "block_end": block_date,
        "received_at": datetime(2024, 2, 1, 2),
        "http_status": status,
        "body": (
            archive_response_body(block_date, block_date) if status == 200 else None
        ),
        **others,
    }


def attempt_log(
    spark: SparkSession, attempts: Iterable[dict], first_id: int = 1
) -> DataFrame:
    return table(
        spark,
        ATTEMPT_SCHEMA,
        [{"response_id": n, **row} for n, row in enumerate(attempts, first_id)],
    )


def manifest(*chunks: str, total_chunks: int | None = None, total_rows: int = 0) -> str:
    entries = [{"filename": name} for name in chunks]
    declared_chunk_count = len(chunks) if total_chunks is None else total_chunks
    return json.dumps(
        {
            "total_chunks": declared_chunk_count,
            "total_rows": total_rows,
            "chunks": entries,
        }
    )


def bucket_files(
    spark: SparkSession, buckets: Mapping[str, Mapping[str, str | None]]
) -> DataFrame:
    rows = [
        (bucket, path, datetime(2024, 1, 1), text)
        for bucket, files in buckets.items()
        for path, text in files.items()
    ]
    return table(spark, BUCKET_FILE_SCHEMA, rows)


@contextmanager
def override_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
