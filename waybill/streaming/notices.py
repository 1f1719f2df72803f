"""Append-only delay monitors: delays joined to their orders, and delays above their supplier's baseline.

Both join within each micro-batch rather than in the stream. This lets adaptive query execution split skewed
keys, which a streaming join cannot do because it is tied to its state partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import MICROS_PER_DAY, delay_days, time_bucket, utc_date
from waybill.operators.serving import Tables, facts_with_names
from waybill.operators.silver import filter_by_type
from waybill.schemas import DELAYS, ORDER_CREATED, ORDER_DELAYED
from waybill.session import run_in_parallel
from waybill.sources.lake import Lake
from waybill.sources.scratch import snapshot
from waybill.streaming.events import deduplicate_events
from waybill.streaming.monitor import Monitor
from waybill.streaming.runner import MicroBatch

MATCH_WINDOW_DAYS = 14

_ORDER_EVENT_SCHEMA = {
    "event_id": "string",
    "event_type": "string",
    "timestamp": "timestamp",
    "order_id": "string",
    "supplier": "string",
    "sku": "string",
    "qty": "bigint",
    "delay_days": "bigint",
    "date": "date",
}


class OrderDelayPairs(Monitor):
    """Joins each delay to its order's creation events from the preceding 14 days, regardless of arrival order."""

    name = "order_delay_pairs"
    columns = {
        "order_id": "string",
        "supplier": "string",
        "sku": "string",
        "qty": "bigint",
        "ordered_at": "timestamp",
        "delay_event_id": "string",
        "delayed_at": "timestamp",
        "delay_days": "bigint",
    }
    bookkeeping = {"batch_id": "bigint"}
    output_mode = "append"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.seen = lake.table(
            f"monitors/{self.name}_seen", _ORDER_EVENT_SCHEMA | self.bookkeeping, "date"
        )

    def transform(self, events: DataFrame) -> DataFrame:
        events = deduplicate_events(
            events.filter("order_id IS NOT NULL"), ORDER_CREATED, ORDER_DELAYED
        )
        return events.withColumns(
            {"delay_days": delay_days(events), "date": utc_date("timestamp")}
        ).select(*_ORDER_EVENT_SCHEMA)

    def store(self, batch: MicroBatch) -> None:
        new = batch.rows
        offset = F.explode(
            F.sequence(F.lit(-MATCH_WINDOW_DAYS), F.lit(MATCH_WINDOW_DAYS))
        )
        dates = (
            new.select("date")
            .distinct()
            .withColumn("offset", offset)
            .selectExpr("date_add(date, offset) AS date")
        )
        candidates = self.seen.read(self.seen.days_of(dates))
        prior = (
            candidates.filter(F.col("batch_id") < batch.id)
            .drop("batch_id")
            .join(new, "order_id", "left_semi")
        )
        prior = snapshot(prior)
        # Each pair is emitted exactly once, by the batch in which the second of its two events arrives.
        pairs = _join_orders_to_delays(prior.unionByName(new), new).unionByName(
            _join_orders_to_delays(new, prior)
        )
        writes = {
            "pairs": lambda: batch.append(self.table, pairs),
            "seen": lambda: batch.append(self.seen, new),
        }
        run_in_parallel(self.lake.spark, writes)


class DelaysAboveBaseline(Monitor):
    """Emits an alert for each delay that exceeds its supplier's mean delay in the warehouse.

    Baselines are computed when the monitor is created, by default from the lake's own warehouse, and are
    not refreshed.
    """

    name = "delays_above_baseline"
    columns = {
        "event_id": "string",
        "timestamp": "timestamp",
        "supplier": "string",
        "order_id": "string",
        "delay_days": "bigint",
        "baseline_days": "double",
    }
    bookkeeping = {"batch_id": "bigint"}
    output_mode = "append"

    def __init__(self, lake: Lake, warehouse: Tables | None = None):
        super().__init__(lake)
        self.history = snapshot(
            facts_with_names(warehouse or lake.read_warehouse(), DELAYS)
            .groupBy("supplier")
            .agg(
                F.expr("sum(avg_delay_days * delayed_orders)").alias("past_days"),
                F.sum("delayed_orders").alias("past_delays"),
            )
            .filter("past_delays <> 0")
        )

    def transform(self, events: DataFrame) -> DataFrame:
        delays = deduplicate_events(
            events.filter("supplier IS NOT NULL"), ORDER_DELAYED
        )
        return delays.select(
            "event_id",
            "timestamp",
            "supplier",
            "order_id",
            delay_days(delays).alias("delay_days"),
        )

    def store(self, batch: MicroBatch) -> None:
        # Cross-multiply to keep the comparison exact, so a delay equal to the mean does not trigger an alert.
        alerts = (
            batch.rows.join(self.history, "supplier")
            .filter("(delay_days * past_delays - past_days) * sign(past_delays) > 0")
            .withColumns(
                {
                    "baseline_days": F.expr("double(past_days) / past_delays"),
                    "day": utc_date("timestamp"),
                }
            )
        )
        batch.append(self.table, alerts)


def _join_orders_to_delays(
    order_events: DataFrame, delay_events: DataFrame
) -> DataFrame:
    orders = filter_by_type(order_events, ORDER_CREATED).selectExpr(
        "order_id", "supplier", "sku", "qty", "timestamp AS ordered_at"
    )
    delays = filter_by_type(delay_events, ORDER_DELAYED).selectExpr(
        "order_id",
        "event_id AS delay_event_id",
        "timestamp AS delayed_at",
        "delay_days",
        "date AS day",
    )
    elapsed = F.unix_micros("delayed_at") - F.unix_micros("ordered_at")
    # Join each order only to delays in the same or next time bucket, to limit fan-out when order IDs are reused.
    bucket = time_bucket("ordered_at", MATCH_WINDOW_DAYS * MICROS_PER_DAY)
    orders = orders.withColumn("period", F.explode(F.array(bucket, bucket + 1)))
    delays = delays.withColumn(
        "period", time_bucket("delayed_at", MATCH_WINDOW_DAYS * MICROS_PER_DAY)
    )
    return orders.join(delays, ["order_id", "period"]).filter(
        elapsed.between(0, MATCH_WINDOW_DAYS * MICROS_PER_DAY)
    )
