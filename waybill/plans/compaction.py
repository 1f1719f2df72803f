"""Small-file compaction for day-partitioned tables that receive frequent appends."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import total
from waybill.sources.bronze_files import list_parquet_files
from waybill.sources.files import extract_partition_value
from waybill.sources.scratch import snapshot
from waybill.sources.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def files_per_day(table: Table) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per day partition, using only a file listing."""
    day = (
        extract_partition_value("path", table.partition_by)
        .try_cast("date")
        .alias(table.partition_by)
    )
    files = list_parquet_files(table.spark, table.path)
    return files.groupBy(day).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: Table,
    before: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    listing: DataFrame | None = None,
) -> list[str]:
    """Compact the partitions that have more files than their size requires, and return their days.

    All rows are preserved. Concurrent appends to a partition being compacted are unsafe, so pass ``before`` to
    skip active partitions. If a previous run was interrupted mid-swap, missing rows are first restored from its copy.
    To avoid listing files again, pass a :func:`files_per_day` result computed after table recovery as ``listing``.
    """
    if not table.holds():
        return []
    table.recover()
    day = F.col(table.partition_by)
    target_files = F.ceil(F.col("bytes") / target_bytes)
    listing = files_per_day(table) if listing is None else listing
    eligible = listing.filter(day < before if before else day.isNotNull())
    targets = dict(
        eligible.filter(F.col("files") > target_files)
        .select(day.cast("string"), target_files)
        .collect()
    )
    if targets:
        row_count = table.rewrite(
            table.read(targets), partial(_repartition_by_output_file, day, targets)
        )
        log.info(
            "%s: %d rows of %d days compacted", table.path, row_count, len(targets)
        )
    return sorted(targets)


def _repartition_by_output_file(
    day: Column, files: dict[str, int], rows: DataFrame
) -> DataFrame:
    def lookup_by_day(values: Iterable[int]) -> Column:
        return F.map_from_arrays(
            F.lit(list(files)).cast("array<date>"), F.lit(list(values))
        )[day]

    # Hashing the source file and row index distributes even duplicate rows, and is deterministic on task retries.
    row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    partition_id = (
        lookup_by_day(accumulate(files.values()))
        - 1
        - F.pmod(row_hash, lookup_by_day(files.values()))
    )
    return rows.repartitionById(sum(files.values()), partition_id.cast("int"))


def compact_and_verify(bronze: Table, before: date | None = None) -> DataFrame:
    """Compact Bronze and return each day's file counts, with control totals computed from the new files."""
    bronze.recover()
    listing = snapshot(files_per_day(bronze))
    compact(bronze, before, listing=listing)
    files_before = listing.selectExpr("ingest_date", "files AS files_before")
    files_after = files_per_day(bronze).selectExpr(
        "ingest_date", "files AS files_after"
    )
    totals = (
        bronze.read()
        .groupBy(*bronze.schema)
        .count()
        .groupBy("ingest_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            total(F.col("qty") * F.col("count")).alias("qty_sum"),
        )
    )
    return totals.join(files_before, "ingest_date").join(files_after, "ingest_date")
