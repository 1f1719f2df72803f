"""Predict the length of delays announced without a usable revised delivery date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import delay_days
from waybill.models.common import log_order_size
from waybill.operators.silver import filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import ORDER_DELAYED
from waybill.sources.scratch import snapshot

# Pseudo-count of typical delays used to shrink each supplier effect toward zero.
_PRIOR_DELAY_COUNT = 1.5


def predict_delay_length(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the length in days of each delay at or after ``cutoff``, alongside the actual length if known.

    Log delay length is modelled as a linear function of log order size plus a per-supplier effect, fitted on
    delays before ``cutoff``. Fitting on the log scale approximates the median, which keeps the absolute error
    low despite a few very long delays.
    """
    delays = snapshot(
        filter_by_type(events, ORDER_DELAYED).select(
            "event_id",
            "timestamp",
            "supplier",
            delay_days(events).alias("actual_days"),
            log_order_size().alias("size"),
        )
    )
    history = delays.filter(
        (F.col("timestamp") < cutoff) & F.isnotnull("actual_days")
    ).withColumn("log_days", F.expr("log1p(greatest(actual_days, 0))"))
    mean_log_days, mean_size, slope = history.selectExpr(
        "nvl(avg(log_days), 0)",
        "nvl(avg(size), 0)",
        "nvl(regr_slope(log_days, size), 0)",
    ).first()
    baseline = mean_log_days + slope * (F.col("size") - mean_size)
    supplier_effects = history.groupBy("supplier").agg(
        (
            F.sum(F.col("log_days") - baseline) / (F.count("*") + _PRIOR_DELAY_COUNT)
        ).alias("habit")
    )
    predicted = F.expm1(baseline + F.coalesce("habit", F.lit(0.0)))
    return join_lookup(
        delays.filter(F.col("timestamp") >= cutoff),
        supplier_effects,
        "supplier",
        "left",
    ).select(
        "event_id",
        "timestamp",
        "supplier",
        "actual_days",
        predicted.alias("predicted_days"),
    )
