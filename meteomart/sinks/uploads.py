"""Upload the history to a storage bucket, from which other installations build their marts."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, struct, to_json, when

from meteomart import storage
from meteomart.operators.cleaning import sort_history
from meteomart.operators.manifests import CHUNK_PREFIX, MANIFEST_FOLDER, MANIFEST_PREFIX
from meteomart.schema import HISTORY_COLUMNS
from meteomart.session import limit_split_size
from meteomart.sinks.labelled_csv import write_labelled_csv
from meteomart.sources.folders import list_files

# About 12 MB of text per chunk, for buckets with an object size limit.
ROWS_PER_CHUNK = 50_000


def upload_chunks(
    history: DataFrame,
    bucket: str,
    uploaded_at: datetime,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> str:
    """Write the sorted history to ``bucket`` as CSV chunks and a manifest, and return the manifest's path.

    The manifest is published last and atomically, so readers see the previous upload until this one is complete.
    Readers use the manifest whose name sorts last, so the upload is rejected unless its name sorts after all others.
    """
    spark = history.sparkSession
    timestamp = f"{uploaded_at:%Y%m%d_%H%M%S}"
    manifest_folder = f"{bucket}/{MANIFEST_FOLDER}"
    manifest_name = f"{MANIFEST_PREFIX}{timestamp}.json"
    latest_name = max(
        storage.matching_files(spark, f"{manifest_folder}/{MANIFEST_PREFIX}*"),
        default="",
    )
    if latest_name >= manifest_name:
        raise FileExistsError(
            f"Readers would take {manifest_folder}/{latest_name} in place of the new {manifest_name}"
        )
    if history.isEmpty():
        raise ValueError("There is no history to upload")

    chunk_folder = f"{MANIFEST_FOLDER}/{CHUNK_PREFIX}{timestamp}"
    observation = Observation()
    sorted_history = sort_history(history.select(*HISTORY_COLUMNS)).observe(
        observation, count("*").alias("total_rows")
    )
    with limit_split_size(spark):
        write_labelled_csv(sorted_history, f"{bucket}/{chunk_folder}", rows_per_chunk)

    staging_folder = f"{bucket}/{chunk_folder}/_manifest"
    _build_manifest_lines(
        list_files(spark, bucket, f"{bucket}/{chunk_folder}"),
        observation.get["total_rows"],
    ).write.text(staging_folder)
    (part_file,) = storage.matching_files(spark, f"{staging_folder}/part-*")
    storage.move(
        spark, f"{staging_folder}/{part_file}", f"{manifest_folder}/{manifest_name}"
    )
    return f"{manifest_folder}/{manifest_name}"


def _build_manifest_lines(chunks: DataFrame, total_rows: int) -> DataFrame:
    """Build the manifest JSON with one line per chunk, sorted in a single partition because it must be one file."""
    path = col("file_path")
    total_chunks, first_path, last_path = chunks.agg(
        count("*"), F.min(path), F.max(path)
    ).first()
    header = (
        f'{{"total_chunks": {total_chunks}, "total_rows": {total_rows}, "chunks": [\n'
    )
    line = concat(
        when(path == first_path, header).otherwise(""),
        to_json(struct(path.alias("filename"))),
        when(path == last_path, "\n]}").otherwise(","),
    )
    return chunks.repartition(1).sortWithinPartitions(path).select(line)
