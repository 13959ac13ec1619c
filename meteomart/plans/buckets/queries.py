"""Queries on the manifests and CSV files in storage buckets."""

from pyspark.sql import DataFrame, SparkSession

from meteomart.jobs import bucket_marts
from meteomart.operators import manifests
from meteomart.sources.tables import read_table, repartition_small_table
from meteomart.storage import scratch_folder


def _read_bucket_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bucket_files")


def latest_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bucket's latest manifest and its declared totals."""
    return manifests.latest_manifest(_read_bucket_files(spark, tables))


def audit_manifest_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each bucket's chunks against its latest manifest."""
    return manifests.audit_manifest_chunks(_read_bucket_files(spark, tables))


def unlisted_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Find orphaned chunks, which use storage but are not listed in their bucket's latest manifest."""
    return manifests.find_orphaned_chunks(_read_bucket_files(spark, tables))


def read_manifest_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Read history rows from the chunks in each bucket's latest manifest, flagging incomplete uploads."""
    return manifests.read_manifest_chunks(
        repartition_small_table(_read_bucket_files(spark, tables))
    )


def read_first_available(spark: SparkSession, tables: str) -> DataFrame:
    """Read each bucket's history from its chunks, falling back to its single-file upload."""
    return manifests.read_first_available(
        repartition_small_table(_read_bucket_files(spark, tables))
    )


def build_bucket_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write a mart for each bucket, and report its source, row counts, date range and size."""
    uploaded = read_first_available(spark, tables)
    return bucket_marts.build_bucket_marts(
        _read_bucket_files(spark, tables),
        uploaded,
        scratch_folder(spark, "bucket-marts"),
    )
