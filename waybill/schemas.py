"""The data model: events, two dimension tables (catalogs) and three daily metrics.

A schema is an ordered mapping of column name to Spark SQL type, so schemas can be merged with ``|``.
"""

from dataclasses import dataclass

Schema = dict[str, str]

# Event types aggregated into Gold. Producers may send other types, which are not processed beyond Silver.
ORDER_CREATED = "order_created"
ORDER_DELAYED = "order_delayed"
INVENTORY_LOW = "inventory_low"

EVENT_SCHEMA: Schema = {
    "event_id": "string",
    "event_type": "string",
    "timestamp": "timestamp",
    "supplier": "string",
    "sku": "string",
    "qty": "bigint",
    "order_id": "string",
    "expected_delivery": "string",
    "old_delivery": "string",
    "new_delivery": "string",
    "threshold": "bigint",
}

REQUIRED_FIELDS = ("event_id", "event_type", "timestamp")
TIME_FIELDS = ("timestamp", "expected_delivery", "old_delivery", "new_delivery")

# The source position and ingest date of a Bronze row. Duplicates of an event differ only in these columns.
LINEAGE_SCHEMA: Schema = {
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "ingest_date": "date",
}

MESSAGE_SCHEMA: Schema = {
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "received_at": "timestamp",
    "payload": "binary",
}

LINE_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "landed_at": "timestamp",
    "line_text": "string",
}

# Identifies a source record: ("topic", partition, offset) or ("file", file name, line number).
REJECT_KEY_SCHEMA: Schema = {
    "source": "string",
    "origin": "string",
    "position": "bigint",
}
REJECT_SCHEMA: Schema = REJECT_KEY_SCHEMA | {
    "reason": "string",
    "raw": "binary",
    "ingest_date": "date",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True)
class Catalog:
    """A dimension table that maps each name found in events to a stable surrogate key."""

    table: str
    name_column: str
    event_field: str
    owner_column: str

    @property
    def schema(self) -> Schema:
        return {"id": "bigint", self.name_column: "string"}


@dataclass(frozen=True)
class Metric:
    """The aggregates for one event type: a Gold table keyed by name and a daily fact table keyed by dimension ID."""

    name: str
    event_type: str
    catalog: Catalog
    count_column: str
    measure_column: str
    measure_inputs: tuple[str, ...]
    rows_column: str
    gold_type: str = "bigint"
    fact_type: str = "bigint"
    always_daily: bool = False

    @property
    def inputs(self) -> tuple[str, ...]:
        """The event fields required to compute the metric."""
        return (self.catalog.event_field, *self.measure_inputs)

    @property
    def measures(self) -> tuple[str, str]:
        return (self.count_column, self.measure_column)

    @property
    def gold_schema(self) -> Schema:
        date_schema = {"date": "date"} if self.always_daily else {}
        measure_schema = {
            self.count_column: "bigint",
            self.measure_column: self.gold_type,
        }
        return {self.catalog.event_field: "string"} | date_schema | measure_schema

    @property
    def fact_table(self) -> str:
        return f"{self.name}_daily"

    @property
    def fact_key(self) -> list[str]:
        return ["day", self.catalog.owner_column]

    @property
    def fact_schema(self) -> Schema:
        return {
            "id": "bigint",
            "day": "date",
            self.catalog.owner_column: "bigint",
            self.count_column: "bigint",
            self.measure_column: self.fact_type,
            "created_at": "timestamp",
        }


SUPPLIERS = Catalog(
    table="suppliers",
    name_column="name",
    event_field="supplier",
    owner_column="supplier_id",
)
SKUS = Catalog(
    table="skus", name_column="sku_code", event_field="sku", owner_column="sku_id"
)
CATALOGS = (SUPPLIERS, SKUS)

ORDERS = Metric(
    name="orders_created",
    event_type=ORDER_CREATED,
    catalog=SUPPLIERS,
    count_column="total_orders",
    measure_column="total_qty",
    measure_inputs=("qty",),
    rows_column="orders_rows",
    always_daily=True,
)
DELAYS = Metric(
    name="orders_delayed",
    event_type=ORDER_DELAYED,
    catalog=SUPPLIERS,
    count_column="delayed_orders",
    measure_column="avg_delay_days",
    measure_inputs=("old_delivery", "new_delivery"),
    rows_column="delays_rows",
    gold_type="double",
    fact_type="decimal(10,4)",
)
ALERTS = Metric(
    name="inventory_alerts",
    event_type=INVENTORY_LOW,
    catalog=SKUS,
    count_column="low_stock_alerts",
    measure_column="min_threshold",
    measure_inputs=("threshold",),
    rows_column="alerts_rows",
)
METRICS = (ORDERS, DELAYS, ALERTS)

WAREHOUSE_SCHEMAS: dict[str, Schema] = {
    **{catalog.table: catalog.schema for catalog in CATALOGS},
    **{metric.fact_table: metric.fact_schema for metric in METRICS},
}
