"""Versioned Parquet tables with atomic writes.

Spark cannot update plain Parquet in place, and a failed overwrite loses the folder's data.
Each change is therefore written to a new numbered subfolder and is visible only once its marker file exists.
Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallybridge.errors import ConfigurationError
from tallybridge.functions.expressions import is_true
from tallybridge.operators.keyed import last_per_key, anti_join_null_safe
from tallybridge.storage.folders import Folder

PUBLISHED_MARKER = "_PUBLISHED"
MAX_PENDING_UPSERTS = 16


def publish(
    folder: Folder, write_fn: Callable[[Folder], None], label: str = "whole"
) -> Folder:
    """Write the folder's next version with `write_fn`, then commit it with a marker file."""
    version_number = _get_next_version_number(folder)
    folder.touch(f"_BEGUN_{version_number}")
    version = folder / f"{version_number}-{uuid.uuid4().hex[:8]}-{label}"
    write_fn(version)
    version.touch(PUBLISHED_MARKER)
    return version


def is_interrupted(folder: Folder) -> bool:
    """Return whether the folder's next version was started but not published."""
    return (folder / f"_BEGUN_{_get_next_version_number(folder)}").exists()


def list_live_versions(folder: Folder) -> list[Folder]:
    """List the latest full snapshot and the upserts after it, oldest first. Earlier versions may be removed."""
    names = folder.subfolders_with(PUBLISHED_MARKER)
    snapshot_index = max(
        (index for index, name in enumerate(names) if name.endswith("-whole")),
        default=0,
    )
    return [folder / name for name in names[snapshot_index:]]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored in a folder.

    Upserts require either `keys`, which identify the row to replace, or a `combine` function that merges rows
    regardless of order and duplicates. Readers must supply the function, but do not need the keys.
    """

    folder: Folder
    keys: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(list_live_versions(self.folder))

    def next_version_no(self) -> int:
        """Return the version number of the next change, starting at 1."""
        return int(_get_next_version_number(self.folder))

    def read(self, initial: DataFrame | None = None) -> DataFrame:
        """Read a snapshot that later writes do not affect. Return `initial` if nothing has been published yet."""
        versions = list_live_versions(self.folder)
        if not versions:
            if initial is None:
                raise FileNotFoundError(
                    f"no table has been published in {self.folder.path}"
                )
            return initial
        last_version_df = self.folder.spark.read.parquet(versions[-1].path)
        if len(versions) == 1:
            return last_version_df
        base_df, *upsert_dfs = (
            self.folder.spark.read.schema(last_version_df.schema).parquet(version.path)
            for version in versions
        )
        if self.combine:
            return self.combine(
                reduce(DataFrame.union, upsert_dfs, base_df).drop("_deleted")
            )
        keys = last_version_df.schema["_deleted"].metadata["keys"]
        if not keys:
            raise ConfigurationError(
                f"the table in {self.folder.path} must be read with its combine function"
            )
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_version", lit(n)) for n, df in enumerate(upsert_dfs)),
        )
        latest_df = _drop_deleted_rows(
            last_per_key(changes_df, keys, ["_version"]).drop("_version")
        )
        return anti_join_null_safe(
            base_df.drop("_deleted"), changes_df, keys
        ).unionByName(latest_df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, and return the rows read back from storage."""
        version = publish(self.folder, lambda target: df.write.parquet(target.path))
        return self.folder.spark.read.schema(df.schema).parquet(version.path)

    def upsert(self, df: DataFrame, *, delete: Column | None = None) -> None:
        """Insert or replace rows by key; rows that match `delete` remove their key instead.

        Only the changes are written, until enough upserts accumulate to trigger compaction.
        """
        is_deleted = lit(False) if delete is None else is_true(delete)
        changes_df = df.select(
            "*", is_deleted.alias("_deleted", metadata={"keys": list(self.keys)})
        )
        n_versions = len(list_live_versions(self.folder))
        if not n_versions:
            self.replace(_drop_deleted_rows(changes_df))
            return
        publish(
            self.folder, lambda target: changes_df.write.parquet(target.path), "upsert"
        )
        if n_versions >= MAX_PENDING_UPSERTS:
            self.replace(self.read())

    def delete(self, condition: Column, initial: DataFrame) -> None:
        """Delete the rows that match `condition`, seeding the table from `initial` if it does not exist."""
        if self.exists():
            self.delete_keys(self.read().filter(condition))
        else:
            self.upsert(initial, delete=condition)

    def delete_keys(self, deletes_df: DataFrame) -> None:
        """Delete the rows with the given keys from a published table. Only key tombstones are written."""
        keys_df = deletes_df.select(*self.keys)
        if not keys_df.isEmpty():
            self.upsert(
                self.read().limit(0).unionByName(keys_df, allowMissingColumns=True),
                delete=lit(True),
            )

    def insert(self, df: DataFrame, initial: DataFrame) -> None:
        """Insert rows with new keys, if any, seeding the table from `initial` if it does not exist."""
        if not self.exists():
            self.upsert(initial.unionByName(df))
        elif not df.isEmpty():
            self.upsert(df)

    def update(self, df: DataFrame, initial: DataFrame) -> None:
        """Like `insert`, but a row may also replace an existing row with the same key."""
        self.insert(df, anti_join_null_safe(initial, df, self.keys))


def _get_next_version_number(folder: Folder) -> str:
    return f"{max((int(name.split('-')[0]) for name in folder.subfolders_with(PUBLISHED_MARKER)), default=0) + 1:08d}"


def _drop_deleted_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col("_deleted")).drop("_deleted")
