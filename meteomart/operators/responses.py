"""Validate and decode the archive's JSON responses.

A response has ``hourly`` and ``daily`` sections, each a set of arrays parallel to its ``time`` array. All
operations here work on one response row at a time and need no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    isnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from meteomart.functions.columns import evaluate_once
from meteomart.functions.json_text import parse_json, parse_json_elementwise
from meteomart.functions.measures import cast_code
from meteomart.functions.times import date_key, format_time, parse_date, parse_timestamp
from meteomart.retry import SUCCESS
from meteomart.schema import (
    CLOCK_COLUMNS,
    CODE_COLUMNS,
    DAILY_LABELS,
    DAILY_PREFIX,
    HISTORY_COLUMNS,
    HOURLY_LABELS,
)

_SECTION_FIELDS = {"hourly": list(HOURLY_LABELS), "daily": list(DAILY_LABELS)}
_COLUMN_PREFIX = {"hourly": "", "daily": DAILY_PREFIX}


def _body_schema(sections: Iterable[str], with_values: bool) -> str:
    """Build the DDL schema for the known fields of ``sections``.

    If ``with_values`` is false, entries are typed as void: counted but not converted, which takes half the time.
    This can only miscount entries that are nested arrays or objects, and readings are never nested.
    """

    def array_type(section: str, field: str) -> str:
        if not with_values:
            return "array<void>"
        return (
            "array<string>"
            if _COLUMN_PREFIX[section] + field in CLOCK_COLUMNS
            else "array<double>"
        )

    def section_type(section: str) -> str:
        fields = (
            f"{field}: {array_type(section, field)}"
            for field in _SECTION_FIELDS[section]
        )
        return f"struct<time: array<string>, {', '.join(fields)}>"

    return ", ".join(f"{section} {section_type(section)}" for section in sections)


def _has_length_mismatch(section: str) -> Column:
    arrays = array(*(f"_shape.{section}.{field}" for field in _SECTION_FIELDS[section]))
    return exists(
        arrays, lambda entries: array_size(entries) != size(f"_shape.{section}.time")
    )


def with_verdict(attempts: DataFrame) -> DataFrame:
    """Validate each successful attempt's body, adding a ``verdict`` and, if it is well formed, its entry counts.

    The verdict is the first match among ``unreadable`` (not a single complete JSON object),
    ``missing_section`` (a section has no ``time`` array), ``ragged`` (a known array differs in length from
    its ``time`` array), ``empty`` (no hourly entries) and ``ok``. It is null for unsuccessful attempts.
    """
    succeeded = col("http_status") == SUCCESS
    shape = when(
        succeeded,
        parse_json(col("body"), _body_schema(_SECTION_FIELDS, with_values=False)),
    )
    hourly_times = col("_shape.hourly.time")
    daily_times = col("_shape.daily.time")
    verdict = (
        when(isnull("_shape"), when(succeeded, "unreadable"))
        .when(hourly_times.isNull() | daily_times.isNull(), "missing_section")
        .when(_has_length_mismatch("hourly") | _has_length_mismatch("daily"), "ragged")
        .when(size(hourly_times) == 0, "empty")
        .otherwise("ok")
    )
    counts = {
        "hourly_entries": size(hourly_times),
        "daily_entries": size(daily_times),
        "invalid_times": size(
            F.filter(hourly_times, lambda time: parse_timestamp(time).isNull())
        ),
    }
    is_well_formed = col("verdict").isin("ok", "empty")
    return (
        attempts.withColumn("_shape", evaluate_once(shape))
        .withColumn("verdict", verdict)
        .withColumns(
            {name: when(is_well_formed, count) for name, count in counts.items()}
        )
        .drop("_shape")
    )


def validate_responses(attempts: DataFrame) -> DataFrame:
    """Return one row per successful attempt, with the validation results from :func:`with_verdict`."""
    return with_verdict(attempts.filter(col("http_status") == SUCCESS)).select(
        "response_id",
        "province_name",
        "verdict",
        "hourly_entries",
        "daily_entries",
        "invalid_times",
    )


def _parse_sections(responses: DataFrame, *sections: str) -> DataFrame:
    """Replace ``body`` with one column per section: an array of structs, typed and named as in the history."""
    parsed = parse_json_elementwise(
        col("body"), _body_schema(sections, with_values=True)
    )
    section_cols = {
        f"_{section}": _zip_section_entries(section) for section in sections
    }
    return (
        responses.withColumn("_parsed", evaluate_once(parsed))
        .withColumns(section_cols)
        .drop("body", "_parsed")
    )


def _zip_section_entries(section: str) -> Column:
    """Zip a section's arrays into one struct per entry of its ``time`` array."""
    if section == "hourly":
        columns = [
            transform("_parsed.hourly.time", parse_timestamp).alias("observed_at")
        ]
    else:
        columns = [transform("_parsed.daily.time", parse_date).alias("date_key")]
    # arrays_zip pads an empty array with nulls, whereas a null array would make the whole section null.
    empty_array = array()
    for field in _SECTION_FIELDS[section]:
        name = _COLUMN_PREFIX[section] + field
        values = f"_parsed.{section}.{field}"
        if name in CODE_COLUMNS:
            values = transform(values, cast_code)
        elif name in CLOCK_COLUMNS:
            values = transform(values, format_time)
        columns.append(coalesce(values, empty_array).alias(name))
    return F.slice(arrays_zip(*columns), 1, array_size(f"_parsed.{section}.time"))


def _passthrough_columns(responses: DataFrame) -> list[str]:
    return [name for name in responses.columns if name != "body"]


def _decode_section(responses: DataFrame, section: str) -> DataFrame:
    passthrough_cols = _passthrough_columns(responses)
    return (
        _parse_sections(responses, section)
        .select(
            *passthrough_cols, posexplode(f"_{section}").alias("entry_index", "_entry")
        )
        .select(*passthrough_cols, "entry_index", "_entry.*")
    )


def decode_hourly(responses: DataFrame) -> DataFrame:
    """Decode well-formed responses into one row per hourly entry. Columns other than ``body`` are passed through."""
    return _decode_section(responses, "hourly").withColumn(
        "date_key", date_key(col("observed_at"))
    )


def decode_daily(responses: DataFrame) -> DataFrame:
    """Decode well-formed responses into one row per daily entry, with sunrise and sunset formatted as ``HH:mm``."""
    return _decode_section(responses, "daily")


def attach_daily(responses: DataFrame) -> DataFrame:
    """Decode well-formed responses into hourly history rows, enriched with daily fields from the same response.

    Hours with no matching daily entry get null daily fields; if a date is duplicated, its first entry is used.
    Both sections are in the same row, so an array lookup replaces a join.
    """

    def with_daily_entry(hourly_entry: Column) -> Column:
        index = (
            array_position("_dates", date_key(hourly_entry["observed_at"])).cast("int")
            - 1
        )
        return struct(hourly_entry.alias("hour"), get("_daily", index).alias("day"))

    passthrough_cols = [
        name for name in _passthrough_columns(responses) if name != "province_name"
    ]
    return (
        _parse_sections(responses, "hourly", "daily")
        .withColumn("_dates", col("_daily.date_key"))
        .select(
            *passthrough_cols,
            "province_name",
            posexplode(transform("_hourly", with_daily_entry)).alias(
                "entry_index", "_entry"
            ),
        )
        .select(
            *passthrough_cols,
            "province_name",
            "entry_index",
            "_entry.hour.*",
            "_entry.day.*",
        )
        .select(*passthrough_cols, "entry_index", *HISTORY_COLUMNS)
    )
