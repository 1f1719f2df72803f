"""Streaming metrics: headline KPIs, sliding delay windows, order status and topic health.

Each is a streaming aggregation. Spark pre-aggregates each batch map-side, so a hot key costs one state row.
The output contains totals rather than increments, so writing a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.aggregates import latest_non_null, total
from waybill.functions.times import delay_days, parse_instant, utc_date
from waybill.operators import dashboard
from waybill.operators.decoding import decode_messages
from waybill.operators.silver import is_type, filter_by_type
from waybill.schemas import METRICS, ORDER_CREATED, ORDER_DELAYED
from waybill.sources.lake import Lake
from waybill.streaming.events import deduplicate_events
from waybill.streaming.monitor import Monitor
from waybill.streaming.runner import MicroBatch

_SUPPLIER_BUCKETS = 64
_SUPPLIER_TOTALS_SCHEMA = {
    "event_type": "string",
    "supplier": "string",
    "events": "bigint",
    "total_qty": "bigint",
    "avg_delay_days": "double",
    "min_threshold": "bigint",
    "bucket": "int",
}


class LiveKpis(Monitor):
    """Maintain the seven all-time headline KPIs in a single row.

    Two KPIs are averages across suppliers, so per-supplier totals are stored in a separate table,
    hash-partitioned by supplier name. Each batch rewrites only the buckets containing its suppliers.
    """

    name = "live_kpis"
    columns = dashboard.KPIS
    partition = {"period": "string"}

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.totals = lake.table(
            f"monitors/{self.name}_by_supplier", _SUPPLIER_TOTALS_SCHEMA, "bucket"
        )

    def transform(self, events: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_events(
            events, *(metric.event_type for metric in METRICS)
        )
        return deduplicated_df.groupBy("event_type", "supplier").agg(
            F.count("*").alias("events"),
            total(F.when(is_type(ORDER_CREATED), F.col("qty"))).alias("total_qty"),
            F.avg(delay_days(deduplicated_df)).alias("avg_delay_days"),
            F.min("threshold").alias("min_threshold"),
        )

    def store(self, batch: MicroBatch) -> None:
        bucket = F.pmod(F.hash("supplier"), F.lit(_SUPPLIER_BUCKETS))
        self.totals.upsert(
            batch.rows.withColumn("bucket", bucket), ["event_type", "supplier"]
        )
        totals_df = self.totals.read()
        gold = {
            metric: filter_by_type(totals_df, metric.event_type).select(
                "supplier",
                F.col("events").alias(metric.count_column),
                metric.measure_column,
            )
            for metric in METRICS
        }
        self.table.replace_partitions(
            dashboard.compute_kpis(gold).withColumn("period", F.lit("all_time"))
        )

    def read(self) -> DataFrame:
        """Return the current KPIs. Before the first event, totals are 0 and all other KPIs are null."""
        kpi_exprs = (
            (total if name.startswith("total_") else F.max)(name).alias(name)
            for name in self.columns
        )
        return self.table.read().agg(*kpi_exprs)


class DelayWindows(Monitor):
    """Aggregate each supplier's delays over 24-hour windows that slide every six hours, aligned to UTC midnight."""

    name = "delay_windows"
    columns = {
        "supplier": "string",
        "window_start": "timestamp",
        "delayed_orders": "bigint",
        "avg_delay_days": "double",
        "max_delay_days": "bigint",
    }
    key = ("supplier", "window_start")

    def transform(self, events: DataFrame) -> DataFrame:
        delays_df = deduplicate_events(
            events.filter("supplier IS NOT NULL"), ORDER_DELAYED
        )
        return (
            delays_df.withColumn("delay_days", delay_days(delays_df))
            .groupBy("supplier", F.window("timestamp", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("delayed_orders"),
                F.avg("delay_days").alias("avg_delay_days"),
                F.max("delay_days").alias("max_delay_days"),
            )
            .withColumns(
                {"window_start": F.col("window.start"), "day": utc_date("window.start")}
            )
        )


class OrderStatus(Monitor):
    """Track whether each order was created, delayed or both, along with its latest promised delivery."""

    name = "order_status"
    columns = {
        "order_id": "string",
        "status": "string",
        "delays": "bigint",
        "last_event_at": "timestamp",
        "promised_delivery": "timestamp",
    }
    key = ("order_id",)

    def transform(self, events: DataFrame) -> DataFrame:
        is_delay = is_type(ORDER_DELAYED)
        status = (
            F.when(~F.col("created"), "delay_only")
            .when(F.col("delays") > 0, "delayed")
            .otherwise("created")
        )
        promised_delivery = parse_instant(
            F.when(is_delay, F.col("new_delivery")).otherwise(
                F.col("expected_delivery")
            )
        )
        # Partition each order by its earliest event date in the first batch that contains it. This value never
        # changes, and it keeps active orders together in the most recent partitions.
        first_seen = F.struct(
            F.current_timestamp().alias("batch_time"),
            utc_date("timestamp").alias("day"),
        )
        return (
            deduplicate_events(
                events.filter("order_id IS NOT NULL"), ORDER_CREATED, ORDER_DELAYED
            )
            .withColumns({"promise": promised_delivery, "first_seen": first_seen})
            .groupBy("order_id")
            .agg(
                F.bool_or(~is_delay).alias("created"),
                F.count_if(is_delay).alias("delays"),
                F.max("timestamp").alias("last_event_at"),
                latest_non_null("promise").alias("promised_delivery"),
                F.min("first_seen")["day"].alias("day"),
            )
            .withColumn("status", status)
        )


class TopicHealth(Monitor):
    """Track message volume, invalid messages and offset gaps per topic partition and ingest date."""

    name = "topic_health"
    columns = {
        "partition_no": "bigint",
        "day": "date",
        "messages": "bigint",
        "payload_bytes": "bigint",
        "unsound": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "missing_offsets": "bigint",
    }
    key = ("partition_no", "day")

    def watch_topic(
        self, messages: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        return self.watch(messages, trigger_seconds)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            decode_messages(messages)
            .groupBy("partition_no", F.col("ingest_date").alias("day"))
            .agg(
                F.count("*").alias("messages"),
                total(F.octet_length("raw")).alias("payload_bytes"),
                F.count("reason").alias("unsound"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
            .withColumn(
                "missing_offsets", F.expr("last_offset - first_offset + 1 - messages")
            )
        )
