"""Read history that was uploaded to a storage bucket as CSV chunks with a manifest."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meteomart import storage
from meteomart.operators.history_files import describe_files, parse_history_lines
from meteomart.operators.manifests import audit_record_counts, listed_chunks
from meteomart.sources.folders import open_bucket, read_lines

log = logging.getLogger(__name__)

# Sort key for uploaded rows: chunk order in the manifest, then position within the chunk.
UPLOAD_ORDER = ("chunk_index", "position")


class IncompleteUpload(RuntimeError):
    """Raised when a bucket's chunks do not match its manifest."""


def read_uploaded_history(
    spark: SparkSession, bucket: str, allow_partial: bool = False
) -> DataFrame | None:
    """Read the chunks in the latest manifest. Return ``None`` if there is no readable manifest or no data.

    A first pass counts each chunk's records and finds its header. A mismatch with the manifest would leave
    silent gaps in the history, so it raises :class:`IncompleteUpload` unless ``allow_partial`` is set.
    """
    if not storage.exists(spark, bucket):
        return None
    files, manifest = open_bucket(spark, bucket)
    chunk_files = storage.materialize(listed_chunks(manifest).join(files, "file_path"))
    lines = read_lines(spark, bucket, chunk_files)
    chunks = storage.materialize(chunk_files.join(describe_files(lines), "uri"))

    audit = audit_record_counts(
        manifest, chunks.select("bucket_name", "file_path", "records").distinct()
    ).first()
    if audit is None or audit.found_rows == 0:
        return None
    if not audit.is_complete:
        if not allow_partial:
            raise IncompleteUpload(
                f"The chunks do not match their manifest: {audit.asDict()}"
            )
        log.warning("Using an incomplete upload: %s", audit.asDict())
    return parse_history_lines(
        lines, chunks.drop("bucket_name", "file_path"), UPLOAD_ORDER
    )
