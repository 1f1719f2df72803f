"""Builders for small test events, messages and tables. All names and values are synthetic."""

import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.operators.silver import clean_events
from waybill.schemas import (
    EVENT_SCHEMA,
    INVENTORY_LOW,
    MESSAGE_SCHEMA,
    ORDER_CREATED,
    ORDER_DELAYED,
    Schema,
)

RAW_BRONZE_SCHEMA = EVENT_SCHEMA | {"timestamp": "string", "ingest_date": "date"}
REPAIR_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "repair_id": "bigint",
    "repaired_at": "timestamp",
    "record_text": "string",
}

# Valid timestamps whose UTC dates fall in the years 0 and 10000.
BOUNDARY_TIMESTAMPS = ("0001-01-01T00:00:00+03:00", "9999-12-31T23:59:59-03:00")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "decimal(10,4)": pa.decimal128(10, 4),
}
_ids = count(1)


def day(day_of_month: int) -> date:
    return date(2026, 3, day_of_month)


def at(day_of_month: int, time_of_day: str = "10:00:00") -> str:
    """Return a UTC timestamp in March 2026, in the ISO 8601 format that producers send."""
    return f"{day(day_of_month)}T{time_of_day}+00:00"


def make_datetime(day_of_month: int, time_of_day: str = "10:00:00") -> datetime:
    """Return the same timestamp as ``at``, as a naive UTC datetime matching ``collect_rows`` output."""
    return datetime.fromisoformat(f"{day(day_of_month)}T{time_of_day}")


def make_event(event_type: str, timestamp: str | None, **fields) -> dict:
    return {
        "event_id": f"e{next(_ids)}",
        "event_type": event_type,
        "timestamp": timestamp,
    } | fields


def order(
    timestamp: str | None, supplier: str | None = "A", qty: int | None = 1, **fields
) -> dict:
    return make_event(ORDER_CREATED, timestamp, supplier=supplier, qty=qty, **fields)


def make_delay_event(
    timestamp: str,
    old: str | None,
    new: str | None,
    supplier: str | None = "A",
    **fields,
) -> dict:
    return make_event(
        ORDER_DELAYED,
        timestamp,
        supplier=supplier,
        old_delivery=old,
        new_delivery=new,
        **fields,
    )


def alert(
    timestamp: str, sku: str | None = "K", threshold: int | None = 10, **fields
) -> dict:
    return make_event(INVENTORY_LOW, timestamp, sku=sku, threshold=threshold, **fields)


def make_arrow_table(schema: Schema, rows: list[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, schema: Schema, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark, RAW_BRONZE_SCHEMA, [{"ingest_date": day(1)} | row for row in rows]
    )


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_events(bronze(spark, *rows))


def write_table(path: Path, schema: Schema, rows: list[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def append_messages(
    table_dir: Path,
    first_offset: int,
    received_day: int,
    *payloads: dict | bytes | None,
) -> None:
    """Append a Parquet file of messages to a topic table."""
    received_at = make_datetime(received_day).replace(tzinfo=UTC)
    encoded = (
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
        for payload in payloads
    )
    rows = [
        (0, offset, received_at, payload)
        for offset, payload in enumerate(encoded, first_offset)
    ]
    write_table(table_dir / f"{first_offset}.parquet", MESSAGE_SCHEMA, rows)


def write_lines(path: Path, *lines: dict | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{json.dumps(line) if isinstance(line, dict) else line}\n"
            for line in lines
        )
    )
