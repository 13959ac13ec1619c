"""Dated exports for dashboards, written to ``<root>/<mart>/<format>/<yyyy-MM-dd>/<object>.<format>``."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from meteomart import storage
from meteomart.operators.export_listing import FORMATS, group_export_folders
from meteomart.operators.star import Star
from meteomart.operators.views import build_mart_objects, sort_for_export
from meteomart.session import run_concurrently
from meteomart.sinks.labelled_csv import CSV_OPTIONS
from meteomart.sources.folders import list_export_folder

MANIFEST_SCHEMA = (
    "mart_name string, file_format string, export_date date, "
    "files array<struct<name: string, description: string, file: string, size_mb: double>>, "
    "total_size_mb double"
)

_MART_MARKER = "_MART_PATH"
# Names may contain line breaks, and empty names (written as quoted strings) must not be read as null.
_LOSSLESS_CSV_READ_OPTIONS = {"multiLine": True, "lineSep": "\n", "nullValue": "\0"}


@dataclass(frozen=True)
class ExportTarget:
    """Destination of an export. ``mart_path`` identifies the source mart version."""

    root: str
    mart_name: str
    export_date: date
    mart_path: str

    def __post_init__(self) -> None:
        if not self.mart_name or "/" in self.mart_name:
            raise ValueError(
                f"The mart's name must be one folder name, not {self.mart_name!r}"
            )

    def folder(self, file_format: str) -> str:
        if file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {', '.join(FORMATS)}, not {file_format!r}"
            )
        return (
            f"{self.root}/{self.mart_name}/{file_format}/{self.export_date.isoformat()}"
        )

    def path(self, name: str, file_format: str) -> str:
        return f"{self.folder(file_format)}/{name}.{file_format}"


@dataclass(frozen=True)
class ExportResult:
    """Result for one object. ``kept`` means it was already exported for the same mart version and date."""

    name: str
    path: str
    status: Literal["written", "kept", "failed"]
    error: str | None = None


def export_parquet(star: Star, target: ExportTarget) -> list[ExportResult]:
    """Export both dimensions, the fact table and the three views as Parquet, then write their manifest."""
    return export_mart(star, target, "parquet")


def export_csv(star: Star, target: ExportTarget) -> list[ExportResult]:
    """Export all six mart objects as UTF-8 CSV with a header, then write their manifest."""
    return export_mart(star, target, "csv")


def export_facts(
    star: Star, target: ExportTarget, file_format: str = "parquet"
) -> list[ExportResult]:
    """Export only the full fact table, without a manifest."""
    return export_objects(
        {"weather_daily_facts": star.weather_daily_facts}, target, file_format
    )


def export_mart(
    star: Star, target: ExportTarget, file_format: str
) -> list[ExportResult]:
    """Export all six mart objects, replacing any export of a different mart version for the same date.

    The manifest is written last and lists only the successfully exported objects.
    """
    spark = star.weather_daily_facts.sparkSession
    results = export_objects(build_mart_objects(star), target, file_format)
    exported_paths = [
        result.path.removeprefix(f"{target.root}/")
        for result in results
        if result.status != "failed"
    ]
    if exported_paths:
        now = datetime.now()
        listing = list_export_folder(spark, target.root, target.folder(file_format))
        manifest = group_export_folders(
            listing.filter(col("file_path").isin(exported_paths))
        )
        write_manifests(
            manifest.withColumns(
                {
                    "exported_at": lit(now.isoformat()),
                    "mart_path": lit(target.mart_path),
                }
            ),
            f"{target.root}/{target.mart_name}/manifest_{file_format}_{now:%Y%m%d_%H%M%S_%f}.json",
        )
    return results


def export_objects(
    objects: Mapping[str, DataFrame], target: ExportTarget, file_format: str
) -> list[ExportResult]:
    """Write the objects concurrently. A failed write is reported in the results and does not stop the others."""
    spark = next(iter(objects.values())).sparkSession
    writes = [
        partial(_export_object, name, df, target.path(name, file_format), file_format)
        for name, df in objects.items()
    ]
    _prepare_export_folder(spark, target, file_format)
    return run_concurrently(spark, *writes)


def raise_on_failure(results: list[ExportResult]) -> list[ExportResult]:
    """Return ``results``, or raise an error listing every failed object."""
    failures = [
        f"{result.path}: {result.error}"
        for result in results
        if result.status == "failed"
    ]
    if failures:
        raise RuntimeError("Could not export\n" + "\n".join(failures))
    return results


def _prepare_export_folder(
    spark: SparkSession, target: ExportTarget, file_format: str
) -> None:
    """Pin all formats for the export date to one mart version, since location IDs may differ between versions.

    Exports of other versions for that date are archived in the mart's ``_replaced`` folder.
    """
    backup_path = f"{target.root}/{target.mart_name}/_replaced/{target.export_date}_{datetime.now():%Y%m%d_%H%M%S_%f}"
    for fmt in FORMATS:
        marker = f"{target.folder(fmt)}/{_MART_MARKER}"
        if (
            storage.exists(spark, marker)
            and storage.read_text(spark, marker) != target.mart_path
        ):
            storage.move(spark, target.folder(fmt), f"{backup_path}/{fmt}")
    if not storage.exists(
        spark, marker := f"{target.folder(file_format)}/{_MART_MARKER}"
    ):
        storage.write_text(spark, marker, target.mart_path)


def _export_object(
    name: str, df: DataFrame, path: str, file_format: str
) -> ExportResult:
    spark = df.sparkSession
    if storage.is_complete(spark, path):
        return ExportResult(name, path, "kept")
    if any(not entry.startswith("_") for entry in storage.list_names(spark, path)):
        return ExportResult(
            name,
            path,
            "failed",
            "the path holds files of an unfinished export; remove them first",
        )
    try:
        # Append mode lets a retry reuse a folder that a failed or killed write left without data files.
        storage.create_append_writer(sort_for_export(name, df)).save(
            path, file_format, **_format_options(file_format)
        )
    except (PySparkException, Py4JJavaError) as error:
        return ExportResult(name, path, "failed", str(error))
    return ExportResult(name, path, "written")


def _format_options(file_format: str) -> dict[str, bool | str]:
    return CSV_OPTIONS if file_format == "csv" else {}


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    read_options = _LOSSLESS_CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.read.load(
        path, file_format, schema, **_format_options(file_format), **read_options
    )


def write_manifests(manifests: DataFrame, path: str) -> None:
    """Write the output of ``group_export_folders`` as JSON Lines, one manifest per line with a nested file list."""
    manifests.write.json(path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, MANIFEST_SCHEMA, mode="FAILFAST")
