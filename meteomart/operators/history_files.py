"""Parse CSV text into typed history rows. Fields that cannot be cast become null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count_if,
    get,
    greatest,
    is_valid_utf8,
    lit,
    min_by,
    posexplode,
    row_number,
    transform,
    when,
    xxhash64,
)

from meteomart.functions.columns import evaluate_once
from meteomart.functions.csv_text import csv_fields, csv_lines
from meteomart.functions.measures import cast_code, parse_numbers
from meteomart.operators.cleaning import parse_times
from meteomart.operators.lookups import with_join_hint
from meteomart.schema import CODE_COLUMNS, HISTORY_COLUMNS, LABELS, MEASURE_COLUMNS

_NUMERIC_COLUMNS = [*CODE_COLUMNS, *MEASURE_COLUMNS]
_STRING_COLUMNS = [name for name in HISTORY_COLUMNS if name not in _NUMERIC_COLUMNS]
NUMBER_LABELS = [LABELS[name] for name in _NUMERIC_COLUMNS]
TEXT_LABELS = [LABELS[name] for name in _STRING_COLUMNS]


def cast_history_columns(
    df: DataFrame, numbers: Column, strings: Column, passthrough: Sequence[str]
) -> DataFrame:
    """Return the ``passthrough`` columns followed by the 45 typed history columns.

    ``numbers`` and ``strings`` are arrays of raw fields in ``NUMBER_LABELS`` and ``TEXT_LABELS`` order. Numbers are
    parsed as one array because the generated code for 41 separate parses is too large for the JVM to compile.
    """
    return (
        df.select(*passthrough, numbers.alias("_numbers"), strings.alias("_texts"))
        .withColumn("_numbers", parse_numbers(col("_numbers")))
        .selectExpr(
            *passthrough,
            *(
                f"get(_numbers, {index}) AS {name}"
                for index, name in enumerate(_NUMERIC_COLUMNS)
            ),
            *(
                f"nullif(get(_texts, {index}), '') AS {name}"
                for index, name in enumerate(_STRING_COLUMNS)
            ),
        )
        .withColumns({name: cast_code(col(name)) for name in CODE_COLUMNS})
        .transform(parse_times)
        .select(*passthrough, *HISTORY_COLUMNS)
    )


def _with_column_positions(files_df: DataFrame, header: Column) -> DataFrame:
    """Add ``numbers_at`` and ``texts_at``: the index of each history column in ``header``, or -1 if missing."""

    def indexes_of(labels: list[str]) -> Column:
        return transform(
            lit(labels), lambda label: array_position("labels", label).cast("int") - 1
        )

    positions = {
        "numbers_at": indexes_of(NUMBER_LABELS),
        "texts_at": indexes_of(TEXT_LABELS),
    }
    return (
        files_df.withColumn("labels", evaluate_once(csv_fields(header)))
        .withColumns(positions)
        .drop("labels")
    )


def _parse_records(records_df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    """Parse each ``line`` into typed columns using the row's column positions."""

    def fields_at(indexes: str) -> Column:
        return transform(indexes, lambda index: get("fields", index))

    fields_df = records_df.withColumn("fields", csv_fields(col("line")))
    return cast_history_columns(
        fields_df, fields_at("numbers_at"), fields_at("texts_at"), passthrough
    )


def parse_history_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into history rows, prefixed with the other input columns and a ``record_number``.

    Column positions are resolved once per file from its header. Missing columns are null.
    """
    passthrough = [name for name in files_df.columns if name != "file_text"]
    records_df = (
        _with_column_positions(
            files_df.select(
                *passthrough, evaluate_once(csv_lines(col("file_text"))).alias("lines")
            ),
            get("lines", 0),
        )
        .select(
            *passthrough,
            "numbers_at",
            "texts_at",
            posexplode("lines").alias("record_number", "line"),
        )
        .filter(col("record_number") > 0)
    )
    return _parse_records(records_df, [*passthrough, "record_number"])


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return the ``header`` line and ``records`` count per ``uri``. The count is null if the file is not UTF-8."""
    is_non_empty = col("line") != ""
    return lines_df.groupBy("uri").agg(
        min_by("line", when(is_non_empty, col("position"))).alias("header"),
        when(
            bool_and(is_valid_utf8("line")),
            greatest(count_if(is_non_empty) - 1, lit(0)),
        ).alias("records"),
    )


def parse_history_lines(
    lines_df: DataFrame, files_df: DataFrame, passthrough: Sequence[str]
) -> DataFrame:
    """Parse history like :func:`parse_history_files`, but from one row per line, so files can be any size.

    ``files_df`` holds rows from :func:`describe_files`. Only a file's first line is treated as its header; later
    duplicates of that line are parsed as ordinary records.
    """
    layouts_df = _with_column_positions(
        files_df.filter(col("records") > 0), col("header")
    )
    # Replace the long header with its hash so that several times as many files fit in a broadcast.
    layouts_df = with_join_hint(layouts_df.withColumn("header", xxhash64("header")))
    non_empty_df = lines_df.filter(col("line") != "").join(layouts_df, "uri")
    matches_header = xxhash64("line") == col("header")
    occurrence = row_number().over(
        Window.partitionBy(*layouts_df.columns).orderBy("position")
    )
    duplicate_headers_df = (
        non_empty_df.filter(matches_header)
        .withColumn("copy", occurrence)
        .filter(col("copy") > 1)
        .drop("copy")
    )
    return _parse_records(
        non_empty_df.filter(~matches_header).union(duplicate_headers_df), passthrough
    )
