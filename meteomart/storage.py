"""Utilities for Hadoop-compatible file systems: scratch space, file sizes and versioned datasets."""

import atexit
import re
import secrets
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME = re.compile(r"v\d{6,}")
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups allow finer input splits for the expensive step that usually follows.
_STORED_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` (absolute, with scheme), as it appears in Spark's file listings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of files matching a glob pattern, including empty files, which Spark's readers skip."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path)
        if status.isFile()
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, atomically if the file system supports it. ``target`` must not exist."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(
            f"Could not move {source} to {target}; is the name taken?"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for ``df`` with a random attempt ID to isolate its staged files.

    By default, all jobs stage files under the same attempt ID, so the next job to commit would also
    publish any files left behind by a killed job.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which ends with the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="meteomart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/meteomart-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder and delete it when the context exits."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table in a scratch folder and read it back.

    The table survives executor loss, and later reads benefit from column pruning. The upstream shuffle files
    are never needed again, so Spark is configured to clean them up immediately.

    Store an aggregate before joining it back to its source rows: Spark applies skew join optimization only if
    the shuffles on both sides are used solely by that join.
    """
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.options(**_STORED_TABLE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in list_names(spark, root)
        if _VERSION_NAME.fullmatch(name)
    )


def _version_folder(root: str, version: int) -> str:
    return f"{root}/v{version:06d}"


def next_version(spark: SparkSession, root: str) -> str:
    """Return the folder for the next version of the dataset at ``root``. Concurrent writers are not supported.

    Datasets are replaced by adding a version, so a failed write never corrupts the version readers are using.
    """
    return _version_folder(root, max(_version_numbers(spark, root), default=0) + 1)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the folder of the latest committed version, or ``None`` if there is none."""
    folders = (
        _version_folder(root, version)
        for version in reversed(_version_numbers(spark, root))
    )
    return next((folder for folder in folders if is_complete(spark, folder)), None)
