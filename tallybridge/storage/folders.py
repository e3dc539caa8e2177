"""Helpers for Hadoop-compatible file systems and the shared folder for intermediate data."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallybridge.errors import ConfigurationError

# Environment variable used as a fallback for `spark.checkpoint.dir` in local mode.
LOCAL_FOLDER_ENV_VAR = "TALLYBRIDGE_LOCAL_DIR"

# Parquet options for rows of about 1 MB. Readers batch thousands of rows, but a batch never spans row groups.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_staged_folders: ContextVar[list["Folder"]] = ContextVar("staged")


@dataclass(frozen=True)
class Folder:
    """A path that Spark can read and write. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._locate()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, for readers other than Spark."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toString()

    def listing(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of this file, or of each entry in this folder."""
        file_system, path = self._locate()
        entries = file_system.listStatus(path)
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in entries
        )

    def subfolders_with(self, file_name: str) -> list[str]:
        """Return the sorted names of the direct subfolders that contain `file_name`."""
        return [name for name, _ in self.matching(f"*/{file_name}")]

    def matching(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the sorted glob matches in this folder, each as a tuple of relative path components."""
        file_system, path = (self / pattern)._locate()
        matched_paths = (
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return sorted(
            tuple(matched_path.split("/")[-1 - pattern.count("/") :])
            for matched_path in matched_paths
        )

    def touch(self, file_name: str) -> None:
        """Create an empty file in this folder."""
        file_system, path = (self / file_name)._locate()
        file_system.createNewFile(path)

    def rename(self, target: "Folder") -> None:
        """Rename this file to `target`, which must not already exist."""
        file_system, path = self._locate()
        # Move local files without their checksums; otherwise a corrupt file could not even be read and quarantined.
        rename_fs = (
            file_system.getRaw()
            if file_system.getUri().getScheme() == "file"
            else file_system
        )
        if target.exists() or not rename_fs.rename(path, target._locate()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave it unset, and name a folder in TALLYBRIDGE_LOCAL_DIR instead.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and context.master.split("[")[0] == "local":
        path = os.environ.get(LOCAL_FOLDER_ENV_VAR)
    if not path:
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return Folder(spark, path)


def fresh_folder(spark: SparkSession) -> Folder:
    """Return a unique, unused path in the shared folder."""
    return get_shared_folder(spark) / f"tallybridge-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: `output_dir` if given, otherwise a new scratch folder for a trial run."""
    return Folder(spark, output_dir) if output_dir else fresh_folder(spark)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as Parquet so that Spark uses its actual size.

    A checkpoint inherits the size estimate of its plan, which quickly grows to millions of digits
    in iterative joins.
    """
    folder = fresh_folder(rows.sparkSession)
    _staged_folders.get([]).append(folder)
    rows.write.options(**(options or {})).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def staging() -> Iterator[None]:
    """On exit, delete the folders that `stage` created in this context. Consume or save all results before then."""
    created_folders = []
    token = _staged_folders.set(created_folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in created_folders:
            file_system, path = folder._locate()
            file_system.delete(path, True)
