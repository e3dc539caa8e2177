"""Log tables in Spark's native layout: partitioned by date and bucketed by their grouping key.

All rows for a key share one partition date, so a date range query reads complete keys from a few partitions, and
dropping old partitions removes old keys. A failed overwrite would lose the partition, so each write gets its own
partition value, `version=<n>/filed_on=<date>`. A write is visible once marked complete, and may replace some dates.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple, get_args
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, trunc
from pyspark.sql.types import StructType

from tallybridge.errors import ConfigurationError
from tallybridge.storage.folders import Folder
from tallybridge.storage.ledgers import create_empty_df
from tallybridge.storage.tables import (
    MAX_PENDING_UPSERTS,
    Table,
    list_live_versions,
    publish,
)

PartitionPeriod = Literal["day", "week", "month"]

# Sentinel partition for rows with a null date. Every date range read includes it.
UNDATED = date.max

_LAYOUT = "_LAYOUT_"
_COMPLETE = "_COMPLETE"
_REPLACES = "_REPLACES_"


class PartitionLayout(NamedTuple):
    """The date partition granularity and the number of buckets per partition."""

    period: PartitionPeriod
    n_buckets: int

    def filing_date(self, timestamp: Column) -> Column:
        """Return the partition date for a timestamp: the first day of its period, or `UNDATED` if null."""
        day = timestamp.cast("date")
        return coalesce(
            day if self.period == "day" else trunc(day, self.period),
            _date_literal(UNDATED),
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table whose `schema` includes a `key` column and a per-row `time` column.

    Supports one writer at a time. Spark keeps bucketing metadata only in its catalog, so writes and bucketed reads
    register the folder as an external table with a name derived from its location.
    """

    folder: Folder
    schema: str
    key: str
    time: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.folder.subfolders_with(_COMPLETE))

    def layout(
        self, period: PartitionPeriod = "month", n_buckets: int | None = None
    ) -> PartitionLayout:
        """Return the table's layout. The first call persists it, by default with one bucket per shuffle partition."""
        for (name,) in self.folder.matching(f"{_LAYOUT}*"):
            stored_period, stored_buckets = name.removeprefix(_LAYOUT).split("_")
            return PartitionLayout(stored_period, int(stored_buckets))
        if n_buckets is None:
            n_buckets = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        if period not in get_args(PartitionPeriod) or n_buckets < 1:
            raise ConfigurationError(
                f"a table cannot be laid out by {period!r} in {n_buckets} buckets"
            )
        if Table(self.folder).exists():
            raise ConfigurationError(
                f"{self.folder.path} holds a table that is not filed by date"
            )
        self.folder.touch(f"{_LAYOUT}{period}_{n_buckets}")
        return PartitionLayout(period, n_buckets)

    def live_parts(self) -> dict[date, list[str]]:
        """Map each partition date to its live versions. All other partition folders may be removed."""
        entries = self.folder.matching("version=*/*")
        versions_by_date = defaultdict(list)
        committed_versions = {version for version, name in entries if name == _COMPLETE}
        # Entries are sorted by name, so a version's marker files precede its partitions.
        for version, name in (
            entry for entry in entries if entry[0] in committed_versions
        ):
            if name.startswith(_REPLACES):
                versions_by_date.pop(
                    date.fromisoformat(name.removeprefix(_REPLACES)), None
                )
            elif name.startswith("filed_on="):
                versions_by_date[
                    date.fromisoformat(name.removeprefix("filed_on="))
                ].append(version.removeprefix("version="))
        return dict(versions_by_date)

    def dead_parts(self) -> list[tuple[date, Folder]]:
        """List the partition folders that new reads no longer use: replaced, dropped or orphaned by failed writes.

        Writes after the last committed version are excluded, since they may still be in progress.
        """
        # List commits first, so a write that commits concurrently is treated as still in progress.
        last_committed = max(self.folder.subfolders_with(_COMPLETE), default="")
        live_partitions = {
            (f"version={name}", f"filed_on={day}")
            for day, names in self.live_parts().items()
            for name in names
        }
        return [
            (
                date.fromisoformat(name.removeprefix("filed_on=")),
                self.folder / version / name,
            )
            for version, name in self.folder.matching("version=*/filed_on=*")
            if version <= last_committed and (version, name) not in live_partitions
        ]

    def read(
        self,
        since: date | None = None,
        until: date | None = None,
        *,
        bucketed: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table, including `filed_on`, pruned to the partitions that cover the date range.

        Later writes do not affect the result. `bucketed` allows grouping and joining by the key without a shuffle,
        using one task per bucket; leave it off if the keys may be heavily skewed.
        """
        spark = self.folder.spark
        partitions = [
            (version, day)
            for day, versions in self.live_parts().items()
            for version in versions
        ]
        if not partitions:
            return create_empty_df(spark, f"{self.schema}, filed_on date")
        if bucketed:
            table_name = self._in_catalog()
            partition_specs = " ".join(
                f"PARTITION (version = '{version}', filed_on = '{day}')"
                for version, day in partitions
            )
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
            partition_values = ", ".join(
                f"'{version}/{day}'" for version, day in partitions
            )
            df = spark.table(table_name).filter(
                f"concat(version, '/', string(filed_on)) IN ({partition_values})"
            )
        else:
            paths = (
                (self.folder / f"version={version}" / f"filed_on={day}").path
                for version, day in partitions
            )
            df = (
                spark.read.schema(self._stored_schema())
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        if since or until:
            start_date = self.layout().filing_date(_date_literal(since or date.min))
            filed_on = col("filed_on")
            df = df.filter(
                filed_on.between(start_date, _date_literal(until or UNDATED))
                | (filed_on == _date_literal(UNDATED))
            )
        return self._without_deleted(df.drop("version"))

    def append(
        self, df: DataFrame, partition_time: Column, *, skewed: bool = False
    ) -> None:
        """Atomically append rows under the date of `partition_time`, which must be the same for all rows of a key.

        Each bucket is written by one task. Set `skewed` to split large buckets across tasks according to their size.
        """
        layout = self.layout()
        dated_df = df.withColumn("filed_on", layout.filing_date(partition_time))
        self._publish(
            self._balanced(dated_df)
            if skewed
            else dated_df.repartition(layout.n_buckets, self.key)
        )
        self._rewrite(
            [
                day
                for day, versions in self.live_parts().items()
                if len(versions) > MAX_PENDING_UPSERTS
            ]
        )

    def delete(self, deletes_df: DataFrame) -> None:
        """Delete a subset of the rows returned by `read`. For each key, these must be its earliest rows.

        Fully deleted partitions are dropped without writing data. In the others, a tombstone per key hides its rows
        up to the latest deleted one until `reclaim`. `deletes_df` is read twice, for its key, time and `filed_on` only.
        """
        delete_counts = dict(deletes_df.groupBy("filed_on").count().collect())
        stored_counts = dict(
            self.read()
            .filter(_build_partition_filter(delete_counts))
            .groupBy("filed_on")
            .count()
            .collect()
        )
        fully_deleted_days = {
            day for day, n_rows in stored_counts.items() if n_rows == delete_counts[day]
        }
        if fully_deleted_days:
            self._publish(None, replacing=fully_deleted_days)
        if partly_deleted_days := stored_counts.keys() - fully_deleted_days:
            cutoffs_df = (
                deletes_df.filter(_build_partition_filter(partly_deleted_days))
                .groupBy(self.key, "filed_on")
                .agg(F.max(self.time))
            )
            tombstones_df = cutoffs_df.toDF("marked_key", "marked_on", "through")
            publish(
                self.folder / "deletions",
                lambda version: tombstones_df.write.parquet(version.path),
                "added",
            )

    def reclaim(self) -> None:
        """Purge deleted rows from all live files, rewriting only the partitions that have tombstones."""
        if (tombstones_df := self._marks()) is not None:
            self._rewrite(
                [
                    row.marked_on
                    for row in tombstones_df.select("marked_on").distinct().collect()
                ]
            )
            publish(self.folder / "deletions", lambda _: None)

    def _marks(self) -> DataFrame | None:
        paths = [
            version.path
            for version in list_live_versions(self.folder / "deletions")
            if version.path.endswith("added")
        ]
        return self.folder.spark.read.parquet(*paths) if paths else None

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        if (tombstones_df := self._marks()) is None:
            return df
        is_deleted = (col(self.key) == col("marked_key")) & (
            col(self.time) <= col("through")
        )
        return df.join(tombstones_df, is_deleted, "left_anti")

    def _rewrite(self, days: Collection[date]) -> None:
        if days:
            self._publish(
                self._balanced(self.read().filter(_build_partition_filter(days))),
                replacing=days,
            )

    def _balanced(self, df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash(self.key), self.layout().n_buckets)
        return df.withColumn("_bucket", bucket).hint("rebalance", "filed_on", "_bucket")

    def _publish(self, df: DataFrame | None, replacing: Collection[date] = ()) -> None:
        version_numbers = (
            int(name.removeprefix("version=").split("-")[0])
            for (name,) in self.folder.matching("version=*")
        )
        version = f"{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        if df is not None:
            output_df = df.select(
                *StructType.fromDDL(self.schema).names,
                lit(version).alias("version"),
                "filed_on",
            )
            output_df.write.insertInto(self._in_catalog())
        for marker in (*(f"{_REPLACES}{day}" for day in replacing), _COMPLETE):
            (self.folder / f"version={version}").touch(marker)

    def _stored_schema(self) -> str:
        return f"{self.schema}, version string, filed_on date"

    def _in_catalog(self) -> str:
        location = unquote(self.folder.uri()).replace("\\", "\\\\").replace("'", "\\'")
        definition = (
            f"({self._stored_schema()}) USING parquet PARTITIONED BY (version, filed_on) CLUSTERED BY ({self.key})"
            f" SORTED BY ({self.key}) INTO {self.layout().n_buckets} BUCKETS LOCATION '{location}'"
        )
        table_name = (
            f"tallybridge_{hashlib.sha256(definition.encode()).hexdigest()[:24]}"
        )
        self.folder.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        return table_name


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def _build_partition_filter(days: Collection[date]) -> Column:
    return col("filed_on").isin([_date_literal(day) for day in days])
