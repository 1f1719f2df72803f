"""A Parquet table with a declared schema, usually partitioned by day."""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waybill.functions.frames import conform_to_schema, empty_df
from waybill.schemas import Schema, to_ddl
from waybill.sources.files import NULL_PARTITION, Location, escape_glob

# A day partition value: a date, an ISO date string, or ``None`` for the null partition.
Day = date | str | None
Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table in the lake. Writes return their row count and assume a single writer per partition at a time.

    ``required`` names a column that is never null in data rows. Rows where it is null are *tombstones* and are
    filtered out on read. ``append_only`` means rows are never updated, so a rewrite is only a compaction.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    required: str | None = None
    append_only: bool = False

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, only those partition directories are listed and read.

        A missing table or partition is treated as empty.
        """
        paths = self._folders(days)
        if not paths:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        df = conform_to_schema(reader.parquet(*paths), self.schema)
        return df.filter(F.isnotnull(self.required)) if self.required else df

    def holds(self, days: Collection[Day] | None = None) -> bool:
        """Return whether the table, or any of the given day partitions, exists."""
        return bool(self._folders(days))

    def held_days(self, days: Collection[Day]) -> list[Day]:
        """Return the subset of ``days`` whose partitions exist."""
        existing_days = {path.rpartition("=")[2] for path in self._folders(days)}
        return [day for day in days if str(day or NULL_PARTITION) in existing_days]

    def days_of(self, df: DataFrame) -> list[Day]:
        """Collect the distinct day partitions in ``df``. The result is small, with one value per calendar day.

        Values are returned as strings because a bad timestamp can have a year outside Python's date range.
        """
        days_df = df.select(self.partition_by).distinct()
        return [
            day
            for (day,) in days_df.select(
                F.col(self.partition_by).cast("string")
            ).collect()
        ]

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table."""
        return self._write(df, "append")

    def append_missing(self, df: DataFrame, days: Collection[Day] | None = None) -> int:
        """Append only rows not already stored, making retries idempotent even after a partial write.

        Rows are compared on all columns, respecting duplicate counts. Existing partitions are first semi-joined
        to ``df`` on a row hash, so for a small, cached batch they are scanned but not shuffled.
        Pass ``days``, if already known, to save a Spark job.
        """
        if self.holds(days):
            df = conform_to_schema(df, self.schema)
            row_hash = F.xxhash64(*self.schema).alias("_digest")
            existing_df = self.read(
                self.partition_by and (days or self.days_of(df))
            ).select("*", row_hash)
            df = df.exceptAll(
                existing_df.join(df.select(row_hash), "_digest", "left_semi").drop(
                    "_digest"
                )
            )
        return self.append(df)

    def replace_partitions(self, df: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions to replace")
        return self._write(df, "overwrite", layout)

    def clear(self, days: Collection[Day]) -> None:
        """Clear the given partitions. Spark cannot overwrite a partition with zero rows, so each gets a tombstone."""
        if self.required is None:
            raise ValueError(f"{self.path} cannot tell a blank row from a real one")
        if self.holds(days):
            partition_column = F.explode(
                F.lit([day and str(day) for day in days])
            ).alias(self.partition_by)
            self.replace_partitions(self.spark.range(1).select(partition_column))

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        days: Collection[Day] | None = None,
    ) -> int:
        """Upsert ``df`` using a null-safe match on ``key_columns``. Pass its partitions as ``days`` if known.

        A key must never move between partitions. New partitions need no staging copy and are written directly.
        """
        self.recover()
        if not self.holds(days):
            return self.replace_partitions(df)
        days = {str(day or NULL_PARTITION) for day in days or self.days_of(df)}
        existing_days = [path.rpartition("=")[2] for path in self._folders(days)]
        day_exists = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        ).isin(existing_days)
        rows_written = (
            self.replace_partitions(df.filter(~day_exists))
            if len(existing_days) < len(days)
            else 0
        )
        if existing_days:
            keys_df = df.select(F.struct(*key_columns).alias("_key"))
            unchanged_df = self.read(existing_days).join(
                keys_df, F.struct(*key_columns) == F.col("_key"), "left_anti"
            )
            rows_written += self.rewrite(
                unchanged_df.unionByName(
                    conform_to_schema(df.filter(day_exists), self.schema)
                )
            )
        return rows_written

    def rewrite(self, df: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite partitions, or an entire unpartitioned table, with rows derived from their current contents.

        Spark replaces a partition by deleting the old directory and then moving the new one into place. A failure
        between those steps would lose data, so the rows are written to a staging copy first. Call
        :meth:`recover` before reading the rows to rewrite.
        """
        staging_path = f"{self._copies}/{uuid.uuid4().hex}"
        conform_to_schema(df, self.schema).write.parquet(staging_path)
        complete_marker = Location(self.spark, f"{staging_path}/_COMPLETE")
        complete_marker.touch()
        rows_written = self._write(self._read_copy(staging_path), "overwrite", layout)
        complete_marker.remove()
        Location(self.spark, staging_path).remove()
        return rows_written

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite` from its staging copy.

        Append-only tables restore only the missing rows, preserving any later appends. The staging copy
        belongs to an earlier run, so it is marked as restored and left in place.
        """
        restore = (
            self.append_missing
            if self.append_only
            else partial(self._write, mode="overwrite")
        )
        for name in Location(self.spark, self._copies).names():
            staging_path = f"{self._copies}/{name}"
            restored_marker = Location(self.spark, f"{staging_path}/_RESTORED")
            if (
                Location(self.spark, f"{staging_path}/_COMPLETE").exists()
                and not restored_marker.exists()
            ):
                restore(self._read_copy(staging_path))
                restored_marker.touch()

    @property
    def _copies(self) -> str:
        # Overwriting an unpartitioned table replaces its whole directory, so stage outside it.
        return f"{self.path}/_copies" if self.partition_by else f"{self.path}_copies"

    def _read_copy(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(staging_path)

    def _folders(self, days: Collection[Day] | None) -> list[str]:
        if days is None:
            return [self.path] if Location(self.spark, self.path).exists() else []
        day_values = ",".join({str(day or NULL_PARTITION) for day in days})
        return (
            Location(
                self.spark, f"{self.path}/{self.partition_by}={{{day_values}}}"
            ).matches()
            if day_values
            else []
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance to limit files per partition: AQE coalesces small partitions and splits large ones."""
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def _write(self, df: DataFrame, mode: str, layout: Layout | None = None) -> int:
        if escape_glob(self.path) != self.path:
            raise ValueError(
                f"{self.path} could not be read back, because Spark would take it for a glob pattern"
            )
        partition_columns = [self.partition_by] if self.partition_by else []
        observation = Observation()
        df = (
            conform_to_schema(layout(df), self.schema)
            if layout
            else self._balanced(conform_to_schema(df, self.schema))
        )
        df = df.observe(observation, F.count("*").alias("rows"))
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns).parquet(self.path, compression="snappy")
        return observation.get["rows"]
