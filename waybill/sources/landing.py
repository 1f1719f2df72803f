"""Readers for JSON Lines landing files, parallelized regardless of file size.

A file's ingest date is the UTC date of its modification time. Copied or restored files lose that time, so
metadata can also be given as partition directories: ``landed_on=2026-03-02/file_name=north.jsonl/<any file>``.
Multiple files in such a directory are treated as parts of one logical file, ordered by name.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.records import is_blank
from waybill.functions.times import utc_date
from waybill.operators.decoding import MALFORMED, decode_records
from waybill.session import cached
from waybill.sources.files import (
    BATCH_BYTES,
    Location,
    extract_file_name,
    extract_partition_value,
    stream_options,
)
from waybill.sources.scratch import snapshot

# Together with BATCH_BYTES, this keeps each group's split summary small enough to broadcast.
FILES_PER_GROUP = 50_000

_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zstd?)$"
# Metadata files and directories that Spark and Hadoop write alongside the data.
_METADATA_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)(/|$)"
)


def read_lines(
    spark: SparkSession, path: str, files_per_group: int = FILES_PER_GROUP
) -> list[DataFrame]:
    """Read lines from a file, directory or glob pattern, returning one DataFrame per bounded group of whole files."""
    if not Location(spark, path).has_matches():
        raise FileNotFoundError(f"no landing file or folder at {path}")
    files_df = spark.read.options(**_OPTIONS).format("binaryFile").load(path)
    n_files, n_bytes = files_df.selectExpr("count(*)", "nvl(sum(length), 0)").first()
    n_groups = math.ceil(max(n_files / files_per_group, n_bytes / BATCH_BYTES, 1))
    # File path filters are pushed down to the file listing, so each group opens only its own files.
    file_group = F.pmod(
        F.xxhash64(_logical_file_path("_metadata.file_path")), F.lit(n_groups)
    )
    text_df = spark.read.options(**_OPTIONS).text(path)
    return [
        _with_file_metadata(text_df.filter(file_group == group_id))
        for group_id in range(n_groups)
    ]


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from each new file under a directory, including files with an old modification time."""
    if not Location(spark, landing_dir).exists():
        raise FileNotFoundError(f"no landing folder at {landing_dir}")
    reader = spark.readStream.options(**_OPTIONS, **stream_options(files_per_batch))
    return _with_file_metadata(reader.text(landing_dir))


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List paths at or under ``path`` that Spark skips for their ``_`` or ``.`` prefix, excluding its own metadata."""
    candidates, parent_glob = Location(spark, path).matches(), path.rstrip("/")
    while Location(spark, f"{parent_glob}/*").has_matches():
        candidates += Location(spark, f"{parent_glob}/[_.]*").matches()
        parent_glob += "/*"
    return [
        name
        for name in candidates
        if re.search(r"/(\.[^/]*|_[^/=]*)$", name)
        and not _METADATA_PATH_PATTERN.search(name)
    ]


@contextmanager
def decoded_lines(
    lines: DataFrame, root: str, extra_fields: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the non-blank lines read from ``root``, decoded once and cached until the context exits.

    Adds ``file_name``, ``line_no``, ``ingest_date`` and ``bad_lines`` (the file's invalid line count).
    Spark reads a large file as multiple splits, so these columns are derived from one summary row per
    split to avoid shuffling a whole file into one task. Only invalid lines keep their ``raw`` text.
    """
    annotated_df = lines.withColumns(
        {
            "_row": F.monotonically_increasing_id(),
            "_blank": is_blank(F.col("raw")),
            "_bytes": F.octet_length("raw"),
        }
    )
    decoded_df = decode_records(annotated_df, extra_fields)
    # Keep the raw text of the whole first split, as the line that follows a byte-order mark (BOM) is not yet known.
    with cached(
        decoded_df.withColumn(
            "raw", F.expr("if(reason IS NOT NULL OR _split = 0, raw, NULL)")
        )
    ) as records:
        follows_bom = F.equal_null("_row", "_marked_row")
        raw_with_bom = F.concat(F.lit(_BYTE_ORDER_MARK), "raw")
        column_updates = {
            "raw": F.when(follows_bom, raw_with_bom).when(
                F.isnotnull("reason"), F.col("raw")
            ),
            "reason": F.when(follows_bom, MALFORMED).otherwise(F.col("reason")),
            "line_no": F.col("_row") + F.col("_shift"),
        }
        joined_df = records.join(
            snapshot(_summarize_splits(records, root)), ["_path", "_split"]
        )
        temp_columns = [name for name in joined_df.columns if name.startswith("_")]
        yield joined_df.filter(follows_bom | ~F.col("_blank")).withColumns(
            column_updates
        ).drop(*temp_columns)


def _summarize_splits(records: DataFrame, root: str) -> DataFrame:
    is_invalid = F.isnotnull("reason") & ~F.col("_blank")
    splits_df = records.groupBy("_path", "_split", "_modified", "_size").agg(
        F.min("_row").alias("first_row"),
        F.count("*").alias("lines"),
        F.sum(F.col("_bytes") + F.col("_line_end")).alias("bytes"),
        F.count_if(is_invalid).alias("faults"),
        F.min(F.when(is_invalid, F.col("_row"))).alias("first_fault"),
    )
    # Strict JSON forbids a BOM, but Spark's reader strips it, so detect its three bytes from the file size.
    # The difference is two bytes if the last line has no line feed, because one is always counted.
    unread_bytes = F.col("_size") - F.sum("bytes").over(Window.partitionBy("_path"))
    has_bom = (
        (F.col("_split") == 0)
        & unread_bytes.isin(2, 3)
        & ~F.col("_path").rlike(_COMPRESSED_FILE_PATTERN)
    )
    invalid_count = F.col("faults") + F.expr(
        "int(nvl(_marked_row < nvl(first_fault, _marked_row + 1), false))"
    )
    file_window = Window.partitionBy(_logical_file_path("_path"))
    lines_before = F.sum("lines").over(file_window.orderBy("_path", "_split")) - F.col(
        "lines"
    )
    return splits_df.withColumn(
        "_marked_row", F.when(has_bom, F.col("first_row"))
    ).select(
        "_path",
        "_split",
        "_marked_row",
        extract_file_name(records.sparkSession, root, "_path").alias("file_name"),
        F.coalesce(
            extract_partition_value("_path", "landed_on").try_cast("date"),
            utc_date("_modified"),
        ).alias("ingest_date"),
        (lines_before + 1 - F.col("first_row")).alias("_shift"),
        F.sum(invalid_count).over(file_window).alias("bad_lines"),
    )


def _logical_file_path(path_column: str) -> Column:
    return F.regexp_replace(path_column, "(/file_name=[^/]+)/.*", "$1")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # Strip the trailing carriage return at the byte level to preserve lines that are not valid UTF-8.
    line_bytes = F.col("value").cast("binary")
    cr_length = F.col("value").endswith("\r").cast("int")
    return text_df.select(
        F.substring(line_bytes, 1, F.length(line_bytes) - cr_length)
        .cast("string")
        .alias("raw"),
        (cr_length + 1).alias("_line_end"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("_metadata.file_size").alias("_size"),
    )
