"""Readers for a data directory, which stores each feed and warehouse table as a ``<table>.parquet`` file or directory.

A lake root can also be used as a data directory for Bronze and the warehouse tables.
"""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.silver import to_silver
from waybill.schemas import LINE_SCHEMA, MESSAGE_SCHEMA, WAREHOUSE_SCHEMAS, to_ddl
from waybill.sources.files import stream_parquet
from waybill.sources.lake import Lake

BRONZE_TABLE = "bronze_events"
LAYER_SETTING = "spark.waybill.layer"

# Bronze's schema is inferred, as its event time may be a string or a timestamp. 32-bit measures are widened on read.
_SCHEMAS = WAREHOUSE_SCHEMAS | {
    "topic_messages": MESSAGE_SCHEMA,
    "landing_lines": LINE_SCHEMA,
}


class DateRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, preferring the lake table and falling back to ``<name>.parquet``."""
    lake = Lake(spark, data_dir)
    table = (lake.warehouse | {BRONZE_TABLE: lake.bronze}).get(name)
    return table.path if table and table.holds() else f"{lake.root}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(to_ddl(_SCHEMAS[name])) if name in _SCHEMAS else spark.read
    )
    return reader.parquet(table_path(spark, data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WAREHOUSE_SCHEMAS
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to all warehouse tables."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, starting from the beginning."""
    return stream_parquet(
        spark,
        table_path(spark, data_dir, name),
        read_table(spark, data_dir, name).schema,
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Bronze events."""
    return read_table(spark, data_dir, BRONZE_TABLE)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated events used by the reports, from the layer configured by ``LAYER_SETTING``.

    By default, Bronze is cleaned on read. Setting the layer to ``silver`` reads a lake's stored Silver table
    instead, which avoids a shuffle but is only current as of the last refresh cycle.
    """
    layer = spark.conf.get(LAYER_SETTING, "bronze")
    if layer == "bronze":
        return to_silver(read_bronze(spark, data_dir))
    silver = Lake(spark, data_dir).by_event_day.silver
    if layer != "silver" or not silver.holds():
        raise FileNotFoundError(f"{data_dir} has no layer {layer}")
    return silver.read()


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from :func:`read_silver` that have a non-null timestamp."""
    return read_silver(spark, data_dir).filter("timestamp IS NOT NULL")


def get_arrival_date_range(spark: SparkSession, data_dir: str) -> DateRange:
    """Return the earliest and latest ingest dates in Bronze, or an empty range if Bronze is empty."""
    min_date, max_date = (
        read_bronze(spark, data_dir)
        .selectExpr("min(ingest_date)", "max(ingest_date)")
        .first()
    )
    return (
        DateRange(min_date, max_date)
        if min_date
        else DateRange(date(1970, 1, 2), date(1970, 1, 1))
    )
