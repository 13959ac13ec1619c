"""Read folders as DataFrames: manifests and text lines from a storage bucket, and export file sizes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    substring_index,
    try_validate_utf8,
    when,
)

from meteomart import storage
from meteomart.operators.manifests import MANIFEST_FOLDER, MANIFEST_PREFIX

_URI_COLUMN = "_metadata.file_path"


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    return substr("path", lit(len(storage.qualify_path(spark, root)) + 2))


def _uri_range_filter(files: DataFrame) -> Column:
    """Build a predicate that prunes a scan to the files between the minimum and maximum ``uri`` in ``files``."""
    return col(_URI_COLUMN).between(*files.agg(F.min("uri"), F.max("uri")).first())


def _select_file_paths(scan: DataFrame, root: str) -> DataFrame:
    return scan.select(
        _relative_path(scan.sparkSession, root).alias("file_path"),
        col(_URI_COLUMN).alias("uri"),
    )


def list_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """List the non-empty files under ``folder`` with their ``file_path`` (relative to ``root``) and ``size_bytes``."""
    return _scan_binary_files(spark, folder).select(
        _relative_path(spark, root).alias("file_path"),
        col("length").alias("size_bytes"),
    )


def open_bucket(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """List the bucket once and return its non-empty files (``file_path``, ``uri``) and its latest manifest.

    The manifest, if any, is one row of ``bucket_name``, ``file_path`` and ``file_text``. No other file is opened.
    """
    scan = _scan_binary_files(spark, root)
    latest_name = max(
        storage.matching_files(spark, f"{root}/{MANIFEST_FOLDER}/{MANIFEST_PREFIX}*"),
        default="",
    )
    manifest_path = lit(f"{MANIFEST_FOLDER}/{latest_name}")
    file_text = try_validate_utf8(col("content").cast("string"))
    manifest = scan.filter(
        _uri_range_filter(
            _select_file_paths(scan, root).filter(col("file_path") == manifest_path)
        )
    ).select(
        lit(root).alias("bucket_name"),
        manifest_path.alias("file_path"),
        file_text.alias("file_text"),
    )
    return _select_file_paths(scan, root), manifest


def read_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Read a bucket's ``files`` as one row per ``line``, with the source ``uri`` and a sortable ``position``.

    Large files are split across tasks and never loaded whole. The scan is pruned by URI range, so it may include
    other files. Chunks of one upload share a prefix, so those retained from earlier uploads are not opened.
    """
    value = col("value")
    return (
        spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        .filter(_uri_range_filter(files))
        .select(
            col(_URI_COLUMN).alias("uri"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "position"
            ),
            when(value.endswith("\r"), left(value, length(value) - 1))
            .otherwise(value)
            .alias("line"),
        )
    )


def list_export_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """List objects under ``folder`` by ``file_path`` (relative to ``root``), summing ``size_bytes`` over part files."""
    object_path = substring_index("file_path", "/", 4).alias("file_path")
    return (
        list_files(spark, root, folder)
        .groupBy(object_path)
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
