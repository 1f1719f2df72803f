"""Predict which new orders will be delayed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.orders import get_placed_orders
from waybill.functions.times import MICROS_PER_DAY, elapsed
from waybill.models.common import fit_logistic, log_odds, log_order_size
from waybill.operators.silver import filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import ORDER_DELAYED
from waybill.sources.scratch import snapshot

# Pseudo-count of orders used to smooth each delay rate toward the overall rate.
_PRIOR_ORDER_COUNT = 5
_FEATURES = ("supplier_record", "sku_record", "size", "lead_days", "lead_days_squared")


def predict_order_delay(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the delay probability and actual outcome of each order placed at or after ``cutoff``.

    The model is a logistic regression on the supplier and SKU delay rates, order size and promised lead time.
    It is trained only on events before ``cutoff``, so an earlier order that is delayed after the cutoff counts
    as not delayed in training.
    """
    delays = (
        filter_by_type(events, ORDER_DELAYED)
        .groupBy("order_id")
        .agg(F.min("timestamp").alias("delayed_at"))
    )
    is_training = F.col("ordered_at") < cutoff
    lead_days = F.coalesce(
        elapsed("ordered_at", "expected_delivery", MICROS_PER_DAY), F.lit(6)
    )
    orders = snapshot(
        get_placed_orders(events)
        .join(delays, "order_id", "left")
        .select(
            "order_id",
            "supplier",
            "sku",
            log_order_size().alias("size"),
            F.least(F.greatest(lead_days, F.lit(0)), F.lit(14)).alias("lead_days"),
            is_training.cast("int").alias("past"),
            F.when(is_training & (F.col("delayed_at") < cutoff), 1)
            .otherwise(0)
            .alias("past_delay"),
            F.isnotnull("delayed_at").alias("was_delayed"),
        )
    )
    history = orders.filter("past = 1")
    (overall_rate,) = history.selectExpr(
        "(nvl(sum(past_delay), 0) + 1) / (count(*) + 2)"
    ).first()

    order_features = orders.withColumn("lead_days_squared", F.pow("lead_days", 2))
    for key in ("supplier", "sku"):
        delay_stats = history.groupBy(key).agg(
            F.count("*").alias("seen"), F.sum("past_delay").alias("hits")
        )
        # Leave-one-out target encoding: exclude each training order from its own rate to avoid label leakage.
        smoothed_delays = (
            F.expr("nvl(hits - past_delay, 0)") + _PRIOR_ORDER_COUNT * overall_rate
        )
        rate = smoothed_delays / (F.expr("nvl(seen - past, 0)") + _PRIOR_ORDER_COUNT)
        order_features = join_lookup(
            order_features, delay_stats, key, "left"
        ).withColumn(f"{key}_record", log_odds(rate))
        order_features = order_features.drop("seen", "hits")

    probability = fit_logistic(
        order_features.filter("past = 1"), _FEATURES, "past_delay"
    )
    return order_features.filter("past = 0").select(
        "order_id", "supplier", probability.alias("delay_probability"), "was_delayed"
    )
