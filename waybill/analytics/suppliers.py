"""Supplier analytics: scorecards, and detection of name variants that split one supplier's metrics."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.aggregates import total
from waybill.functions.frames import union_all
from waybill.functions.times import delay_days
from waybill.operators.silver import is_type, filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import INVENTORY_LOW, ORDER_CREATED, ORDER_DELAYED
from waybill.sources.scratch import snapshot


def build_scorecard(events: DataFrame) -> DataFrame:
    """Return one row per supplier with its order volume, delays and stock alerts.

    ``delayed_share`` is the fraction of its order ids referenced by any delay event, regardless of who sent it.
    """
    is_order = is_type(ORDER_CREATED)
    is_delay = is_type(ORDER_DELAYED)
    days = F.when(is_delay, delay_days(events)).alias("days")
    # Materialize only the required columns, so the events are cleaned once for all four aggregations below.
    projected = snapshot(
        events.select("supplier", "event_type", "sku", "qty", "order_id", days)
    )
    supplier_events = projected.where("supplier IS NOT NULL")
    volumes = supplier_events.groupBy("supplier").agg(
        F.count_if(is_order).alias("orders"),
        total(F.when(is_order, F.col("qty"))).alias("total_qty"),
        F.count_distinct(F.when(is_order, F.col("sku"))).alias("skus"),
        F.count_if(is_delay).alias("delays"),
        F.count_if(is_type(INVENTORY_LOW)).alias("alerts"),
    )
    order_ids = (
        filter_by_type(supplier_events, ORDER_CREATED)
        .select("supplier", "order_id")
        .dropna()
        .distinct()
    )
    delayed_ids = (
        projected.where(is_delay).selectExpr("order_id", "true AS delayed").distinct()
    )
    shares = (
        join_lookup(order_ids, delayed_ids, "order_id", "left")
        .groupBy("supplier")
        .agg((F.count("delayed") / F.count("*")).alias("delayed_share"))
    )
    scorecard = volumes.join(shares, "supplier", "left").join(
        _compute_delay_stats(supplier_events), "supplier", "left"
    )
    return scorecard.select(
        *(name for name in scorecard.columns if name != "alerts"), "alerts"
    )


def _compute_delay_stats(events: DataFrame) -> DataFrame:
    """Compute the exact mean and median delay per supplier from a histogram, kept small by whole-day values."""
    histogram = events.where("days IS NOT NULL").groupBy("supplier", "days").count()
    supplier_window = Window.partitionBy("supplier")
    lower_median = F.expr("min(days) FILTER (WHERE 2 * through >= n)")
    upper_median = F.expr("min(days) FILTER (WHERE 2 * through > n)")
    return (
        histogram.withColumn(
            "through", F.sum("count").over(supplier_window.orderBy("days"))
        )
        .withColumn("n", F.sum("count").over(supplier_window))
        .groupBy("supplier")
        .agg(
            F.expr("sum(days * count) / sum(count)").alias("mean_delay_days"),
            ((lower_median + upper_median) / 2).alias("median_delay_days"),
        )
    )


def find_name_variants(events: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Map supplier names that differ only in case, spacing or Unicode form to a ``preferred`` spelling.

    Spellings are ranked by presence in ``suppliers``, then by highest event count, then by code point order.
    """
    occurrences = union_all(
        [
            events.selectExpr("supplier AS spelling"),
            suppliers.selectExpr("name AS spelling", "id"),
        ]
    )
    spellings = snapshot(
        occurrences.where("spelling IS NOT NULL")
        .groupBy("spelling")
        .agg(
            F.count_if(F.isnull("id")).alias("events"),
            F.bool_or(F.isnotnull("id")).alias("listed"),
        )
        .withColumn("plain", _normalize_name("spelling"))
    )
    preferred_names = (
        spellings.groupBy("plain")
        .agg(
            F.count("*").alias("size"),
            F.expr("min(struct(NOT listed, -events, spelling))").alias("best"),
        )
        .where("size > 1")
        .selectExpr("plain", "best.spelling AS preferred")
    )
    return join_lookup(spellings, preferred_names, "plain").select(
        "spelling", "preferred", "events", "listed"
    )


def _normalize_name(col_name: str) -> Column:
    """Normalize case, spacing and Unicode form.

    Spark has no NFC normalization, so this step runs in a pandas UDF, once per distinct spelling.
    """

    @F.pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: re.sub(
                " +", " ", unicodedata.normalize("NFC", text).lower()
            ).strip(" ")
        )

    return normalize(col_name)
