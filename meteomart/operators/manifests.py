"""Read and audit histories uploaded to storage buckets as CSV chunks with a JSON manifest.

Functions take ``files_df``: one row per ``bucket_name`` and ``file_path``, with the full ``file_text`` (null if
unreadable). Work is partitioned by file, so one large bucket does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode_outer,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    locate,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from meteomart.functions.columns import evaluate_once
from meteomart.functions.csv_text import csv_lines
from meteomart.functions.json_text import json_integer, json_string, parse_json
from meteomart.functions.measures import zero_if_null
from meteomart.operators.history_files import parse_history_files
from meteomart.operators.lookups import with_join_hint, join_lookup
from meteomart.storage import materialize

# Paths of the manifests, chunks and single history file within a bucket.
MANIFEST_FOLDER = "weather_data"
MANIFEST_PREFIX = "metadata_"
CHUNK_PREFIX = "chunk_"
SINGLE_FILE = "data.csv"

_FILE_KEY = ["bucket_name", "file_path"]
_MANIFEST_SCHEMA = (
    "total_chunks variant, total_rows variant, chunks array<struct<filename: variant>>"
)
_MANIFEST_SUMMARY_COLUMNS = ["manifest_path", "total_chunks", "total_rows"]


def _is_manifest(path: Column) -> Column:
    prefix = f"{MANIFEST_FOLDER}/{MANIFEST_PREFIX}"
    return path.startswith(prefix) & (locate("/", path, len(prefix) + 1) == 0)


def _parse_latest_manifests(files_df: DataFrame) -> DataFrame:
    """Return each bucket's latest manifest path, with its parsed contents in ``stated`` (null if unreadable)."""
    manifest = when(_is_manifest(col("file_path")), struct("file_path", "file_text"))
    total_chunks = json_integer(col("json.total_chunks"))
    total_rows = json_integer(col("json.total_rows"))
    chunk_paths = transform("json.chunks.filename", json_string)
    contents = when(
        total_chunks.isNotNull()
        & total_rows.isNotNull()
        & forall(chunk_paths, isnotnull),
        struct(
            total_chunks.alias("total_chunks"),
            total_rows.alias("total_rows"),
            chunk_paths.alias("paths"),
        ),
    )
    return (
        files_df.select("bucket_name", manifest.alias("manifest"))
        .groupBy("bucket_name")
        .agg(
            F.count("manifest").alias("manifest_count"),
            F.max("manifest").alias("manifest"),
        )
        .withColumn(
            "json",
            evaluate_once(parse_json(col("manifest.file_text"), _MANIFEST_SCHEMA)),
        )
        .select(
            "bucket_name",
            "manifest_count",
            col("manifest.file_path").alias("manifest_path"),
            evaluate_once(contents).alias("stated"),
        )
    )


def _readable_manifests(files_df: DataFrame) -> DataFrame:
    manifests_df = files_df.filter(_is_manifest(col("file_path")))
    return (
        _parse_latest_manifests(manifests_df)
        .filter(isnotnull("stated"))
        .select("bucket_name", "manifest_path", "stated.*")
    )


def latest_manifest(files_df: DataFrame) -> DataFrame:
    """Summarize each bucket's latest manifest: the one whose name sorts last, regardless of modification time.

    A manifest is ``readable`` if it is a single JSON object with integer totals and a list of chunks that all have
    a file name. There is no fallback to an older manifest, since it would describe an older upload.
    """
    return _parse_latest_manifests(files_df).select(
        "bucket_name",
        "manifest_count",
        "manifest_path",
        isnotnull("stated").alias("readable"),
        "stated.total_chunks",
        "stated.total_rows",
        array_size("stated.paths").cast("long").alias("listed_chunks"),
    )


def _count_records(files_df: DataFrame) -> DataFrame:
    """Count each file's non-empty lines after the header as ``records``, which is null if the file has no text."""
    text = col("file_text")
    record_count = when(text != "", greatest(size(csv_lines(text)) - 1, lit(0)))
    return files_df.select(*_FILE_KEY, record_count.alias("records"))


def audit_manifest_chunks(files_df: DataFrame) -> DataFrame:
    """Reconcile each bucket's latest manifest, if readable, with the files in the bucket.

    Entries are not deduplicated, so a chunk listed twice contributes its rows twice, as it would when read. Files
    are reduced to a record count during the scan; their text is never shuffled.
    """
    return audit_record_counts(files_df, _count_records(files_df))


def audit_record_counts(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Audit manifests like :func:`audit_manifest_chunks`, using precomputed ``records`` counts from ``counts_df``."""
    listed_df = (
        _readable_manifests(files_df)
        .select(
            "bucket_name",
            *_MANIFEST_SUMMARY_COLUMNS,
            explode_outer("paths").alias("file_path"),
        )
        .groupBy(*_FILE_KEY, *_MANIFEST_SUMMARY_COLUMNS)
        .agg(F.count("file_path").alias("entries"))
    )
    present_df = counts_df.withColumn("present", lit(True))
    entry_count = col("entries")
    record_count = col("records")
    metrics = {
        "listed_chunks": entry_count,
        "repeated_chunks": when(entry_count > 1, entry_count - 1),
        "absent_chunks": when(isnull("present"), entry_count),
        "unreadable_chunks": when(col("present") & record_count.isNull(), entry_count),
        "found_rows": entry_count * record_count,
    }
    is_complete = (
        (col("listed_chunks") == col("total_chunks"))
        & (col("found_rows") == col("total_rows"))
        & (
            col("repeated_chunks") + col("absent_chunks") + col("unreadable_chunks")
            == 0
        )
    )
    return (
        listed_df.join(present_df, _FILE_KEY, "left")
        .groupBy("bucket_name", *_MANIFEST_SUMMARY_COLUMNS)
        .agg(
            *(F.sum(zero_if_null(count)).alias(name) for name, count in metrics.items())
        )
        .withColumn("is_complete", is_complete)
    )


def listed_chunks(files_df: DataFrame) -> DataFrame:
    """Return the ``chunk_index`` and ``file_path`` of every entry in each bucket's latest manifest."""
    return _readable_manifests(files_df).select(
        "bucket_name", posexplode("paths").alias("chunk_index", "file_path")
    )


def find_orphaned_chunks(files_df: DataFrame) -> DataFrame:
    """Return the chunks that are not listed in their bucket's latest manifest and so will not be read.

    They come from earlier uploads or from one that has not written its manifest; ``modified_at`` distinguishes them.
    Buckets whose latest manifest is missing or unreadable are skipped, since their required chunks are unknown.
    """
    path = col("file_path")
    chunks_df = files_df.filter(
        path.startswith(f"{MANIFEST_FOLDER}/{CHUNK_PREFIX}") & path.endswith(".csv")
    )
    return (
        chunks_df.select(
            *_FILE_KEY,
            "modified_at",
            octet_length("file_text").cast("long").alias("size_bytes"),
        )
        .join(
            with_join_hint(_readable_manifests(files_df).select("bucket_name")),
            "bucket_name",
            "left_semi",
        )
        .join(
            with_join_hint(listed_chunks(files_df).select(*_FILE_KEY).distinct()),
            _FILE_KEY,
            "left_anti",
        )
    )


def _read_files(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    return parse_history_files(
        join_lookup(files_df.select(*_FILE_KEY, "file_text"), selected_df, _FILE_KEY)
    )


def _chunks_with_records(files_df: DataFrame) -> DataFrame:
    """Return the :func:`listed_chunks` that have at least one record, with their bucket's ``is_complete`` flag."""
    counts_df = materialize(_count_records(files_df))
    audits_df = audit_record_counts(files_df, counts_df).select(
        "bucket_name", "is_complete"
    )
    non_empty_df = counts_df.filter(col("records") > 0)
    return (
        listed_chunks(files_df)
        .join(non_empty_df, _FILE_KEY, "left_semi")
        .join(audits_df, "bucket_name")
    )


def read_manifest_chunks(files_df: DataFrame) -> DataFrame:
    """Read all chunks listed in each bucket's latest manifest, skipping missing and unreadable ones.

    ``is_complete`` is false on every row of a bucket that fails :func:`audit_manifest_chunks`, meaning its history
    may be partial. ``chunk_index`` and ``record_number`` define the row order. Columns missing from a
    chunk are null.
    """
    return _read_files(files_df, _chunks_with_records(files_df))


def read_first_available(files_df: DataFrame) -> DataFrame:
    """Read each bucket's preferred ``source``: ``chunks``, falling back to its single ``csv`` if they yield no rows.

    The fallback file has a null ``chunk_index`` and is treated as complete, since it has no manifest to check against.
    """
    chunks_df = _chunks_with_records(files_df).withColumn("source", lit("chunks"))
    fallback_df = (
        files_df.filter(col("file_path") == SINGLE_FILE)
        .select(*_FILE_KEY, lit(True).alias("is_complete"), lit("csv").alias("source"))
        .join(chunks_df.select("bucket_name").distinct(), "bucket_name", "left_anti")
    )
    return _read_files(
        files_df, chunks_df.unionByName(fallback_df, allowMissingColumns=True)
    )
