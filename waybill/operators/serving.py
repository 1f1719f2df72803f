"""Queries and views over the star schema. Tables are keyed by name and may come from a lake, folder or database."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import in_date_range
from waybill.operators.gold import STACKED_MEASURES, stack_metrics
from waybill.operators.ordered import with_rank, with_row_number
from waybill.operators.star import with_dimension_name
from waybill.schemas import ALERTS, DELAYS, METRICS, ORDERS, Metric

Tables = Mapping[str, DataFrame]


def facts_with_names(tables: Tables, metric: Metric) -> DataFrame:
    """Join a fact table to its dimension to add the ``supplier`` or ``sku`` name, dropping orphan facts."""
    return with_dimension_name(
        tables[metric.fact_table], metric.catalog, tables[metric.catalog.table]
    )


def stack_facts(tables: Tables) -> DataFrame:
    """Union the three fact tables, including their dimension names."""
    facts = stack_metrics(
        {metric: facts_with_names(tables, metric) for metric in METRICS}, "fact"
    )
    return facts.select("fact", "day", "name", "id", *STACKED_MEASURES, "created_at")


def read_facts(
    tables: Tables,
    metric: Metric,
    name: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return facts that have a dimension row, newest day first, optionally filtered by exact name and date range.

    An empty name disables the name filter, and the date range is inclusive. Means are returned as floats.
    """
    catalog = metric.catalog
    facts = tables[metric.fact_table].filter(in_date_range("day", start, end))
    dim_df = tables[catalog.table]
    if name:
        dim_df = dim_df.filter(F.col(catalog.name_column) == name)
    matched_df = facts.join(
        dim_df.select(F.col("id").alias(catalog.owner_column)),
        catalog.owner_column,
        "left_semi",
    )
    measure = F.col(metric.measure_column).cast(metric.gold_type)
    result_df = matched_df.select(*metric.fact_schema).withColumn(
        metric.measure_column, measure
    )
    return result_df.orderBy(F.desc("day"), catalog.owner_column)


def orders_created_daily(tables: Tables) -> DataFrame:
    """Return daily orders with supplier names. ``position`` numbers them newest day first, then by name."""
    orders = facts_with_names(tables, ORDERS).select(
        "day", "supplier", "total_orders", "total_qty"
    )
    return with_row_number(orders, "day", "supplier")


def supplier_delay_means(tables: Tables) -> DataFrame:
    """Return each supplier's delay count and the unweighted mean of its daily means, as an exact decimal.

    For example, one ten-day delay on one date and nine two-day delays on another give 6, not 2.8.
    """
    # Sixteen decimal places distinguish any two different means over fewer than a million days each.
    exact_mean = F.sum("avg_delay_days").cast("decimal(20,4)") / F.count("*").cast(
        "decimal(11,0)"
    )
    return (
        facts_with_names(tables, DELAYS)
        .groupBy("supplier")
        .agg(
            F.sum("delayed_orders").alias("delayed_events"),
            exact_mean.alias("avg_delay_days"),
        )
    )


def delays_top_suppliers(tables: Tables) -> DataFrame:
    """Rank all suppliers by mean daily delay, then by delay count. Suppliers tied on both share a position."""
    ranked_df = with_rank(
        supplier_delay_means(tables),
        descending=["avg_delay_days", "delayed_events"],
        block=-F.floor("avg_delay_days", F.lit(3)),
    )
    return ranked_df.withColumn(
        "avg_delay_days", F.col("avg_delay_days").cast("double")
    )


def most_delayed_suppliers(tables: Tables, limit: int) -> DataFrame:
    """Return the top ``limit`` suppliers by mean delay. Each task keeps only its top rows, avoiding a global sort."""
    order = [F.desc("avg_delay_days"), F.desc("delayed_events"), "supplier"]
    top_suppliers = supplier_delay_means(tables).orderBy(*order).limit(limit)
    return top_suppliers.withColumn(
        "avg_delay_days", F.col("avg_delay_days").cast("double")
    )


def inventory_risk(tables: Tables) -> DataFrame:
    """Return alerts per day and SKU code, ranked newest day first, then by most alerts. Ties share a position."""
    alerts = (
        facts_with_names(tables, ALERTS)
        .groupBy("day", F.col("sku").alias("sku_code"))
        .agg(
            F.sum("low_stock_alerts").alias("alerts"),
            F.min("min_threshold").alias("min_threshold"),
        )
    )
    return with_rank(alerts, descending=["day", "alerts"], block=-F.unix_date("day"))


VIEWS = {
    "v_orders_created_daily": orders_created_daily,
    "v_delays_top_suppliers": delays_top_suppliers,
    "v_inventory_risk": inventory_risk,
}


def create_view(tables: Tables, name: str) -> DataFrame:
    """Register one of ``VIEWS`` as a temp view ordered by position. Triggers no job. Call again after each load."""
    df = VIEWS[name](tables)
    # The extra sort columns let Spark spread a large group of tied rows over several tasks.
    df.orderBy("position", *df.columns[:2]).createOrReplaceTempView(name)
    return df.sparkSession.table(name)
