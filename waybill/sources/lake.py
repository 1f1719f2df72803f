"""Data lake layout: the path, schema and partitioning of each table under a root directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import (
    CATALOGS,
    EVENT_SCHEMA,
    LINEAGE_SCHEMA,
    METRICS,
    REJECT_SCHEMA,
    REJECT_KEY_SCHEMA,
    Metric,
    Schema,
)
from waybill.sources.files import Location
from waybill.sources.table import Table

_INTAKE_SCHEMA: Schema = {
    "bronze_rows": "bigint",
    "incomplete_rows": "bigint",
    "ingest_date": "date",
}
_OVERFLOW_SCHEMA: Schema = {
    "fact": "string",
    "day": "date",
    "name": "string",
    "event_count": "bigint",
    "measure": "double",
}
_REPAIRED_SCHEMA: Schema = REJECT_KEY_SCHEMA | {
    "repair_id": "bigint",
    "ingest_date": "date",
}
_SUPPLIER_ALIAS_SCHEMA: Schema = {
    "spelling": "string",
    "retired_id": "bigint",
    "supplier": "string",
    "supplier_id": "bigint",
}
_MERGED_FACT_SCHEMA: Schema = {
    "fact": "string",
    "day": "date",
    "supplier_id": "bigint",
    "id": "bigint",
}


@dataclass(frozen=True)
class Layers:
    """The Silver table and three Gold tables, cleaned, aggregated and partitioned by the ``scope`` column."""

    scope: str
    silver: Table
    gold: dict[Metric, Table]


class Lake:
    """All tables under ``root``. Each table is created on its first write.

    ``extra_fields`` lists additional JSON keys to keep as string columns in Bronze and Silver.
    """

    def __init__(
        self, spark: SparkSession, root: str, extra_fields: Sequence[str] = ()
    ):
        reserved_names = {*EVENT_SCHEMA, *LINEAGE_SCHEMA, "date", "raw", "reason"}
        invalid_fields = [
            name
            for name in extra_fields
            if not name.isidentifier() or name.lower() in reserved_names
        ]
        if invalid_fields:
            raise ValueError(
                f"extra fields need plain names that no other column has: {', '.join(invalid_fields)}"
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.extra_fields = tuple(extra_fields)
        self.event_schema = EVENT_SCHEMA | dict.fromkeys(extra_fields, "string")

        self.bronze = self.table(
            "bronze",
            self.event_schema | LINEAGE_SCHEMA,
            "ingest_date",
            append_only=True,
        )
        self.rejected_records = self.table(
            "rejects/records", REJECT_SCHEMA, "ingest_date"
        )
        rejected_event_schema = self.event_schema | {
            "timestamp": "string",
            "reason": "string",
            "ingest_date": "date",
        }
        self.rejected_events = self.table(
            "rejects/events", rejected_event_schema, "ingest_date"
        )
        self.rejected_files = self.table(
            "rejects/files", {"file": "string", "problem": "string"}
        )
        self.rejected_facts = self.table("rejects/facts", _OVERFLOW_SCHEMA)
        self.repaired_records = self.table(
            "rejects/repaired", _REPAIRED_SCHEMA, "ingest_date"
        )

        self.by_event_day = self._layers("", "date")
        self.by_arrival_day = self._layers("by_arrival_day/", "ingest_date")
        self.by_file = self._layers("by_file/", "file_name")
        self.intake = self.table("by_arrival_day/intake", _INTAKE_SCHEMA, "ingest_date")

        self.catalogs = {
            catalog: self.table(f"warehouse/{catalog.table}", catalog.schema)
            for catalog in CATALOGS
        }
        self.facts = {
            metric: self.table(
                f"warehouse/{metric.fact_table}",
                metric.fact_schema,
                "day",
                sort_by=[metric.catalog.owner_column],
            )
            for metric in METRICS
        }
        self.retired_spellings = self.table("spellings/retired", _SUPPLIER_ALIAS_SCHEMA)
        self.folded_facts = self.table("spellings/folded_facts", _MERGED_FACT_SCHEMA)

    @property
    def warehouse(self) -> dict[str, Table]:
        """The two catalog tables and three fact tables, keyed by table name."""
        catalogs = {catalog.table: table for catalog, table in self.catalogs.items()}
        return catalogs | {
            metric.fact_table: table for metric, table in self.facts.items()
        }

    def read_warehouse(self) -> dict[str, DataFrame]:
        """Read the catalog and fact tables into DataFrames keyed by table name."""
        return {name: table.read() for name, table in self.warehouse.items()}

    def table(
        self, name: str, schema: Schema, partition_by: str | None = None, **options
    ) -> Table:
        """Return the table in directory ``name`` under the lake root."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by, **options)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint path for a stream's offsets and state, stored alongside its output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def mark(self, name: str) -> Location:
        """Return a marker file that caches one number, such as a table's maximum id, to avoid a scan."""
        return Location(self.spark, f"{self.root}/marks/{name}")

    def _layers(self, prefix: str, scope: str) -> Layers:
        partition_schema = {scope: LINEAGE_SCHEMA.get(scope, "date")}
        # Sort by event type so each Gold aggregation can skip the row groups of the other two types.
        silver_schema = self.event_schema | {"date": "date"} | partition_schema
        silver = self.table(
            f"{prefix}silver",
            silver_schema,
            scope,
            sort_by=["event_type"],
            required="event_type",
            append_only=True,
        )
        gold = {
            metric: self.table(
                f"{prefix}gold/{metric.name}",
                metric.gold_schema | partition_schema,
                scope,
                required=metric.count_column,
            )
            for metric in METRICS
        }
        return Layers(scope, silver, gold)
