"""Dashboard KPIs and chart data, computed from the three Gold tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import total
from waybill.functions.frames import union_all
from waybill.operators.gold import stack_metrics
from waybill.operators.ordered import with_rank_by_count
from waybill.schemas import ALERTS, DELAYS, ORDERS, Metric

KPIS = {
    "total_orders": "bigint",
    "total_qty": "bigint",
    "avg_per_supplier": "double",
    "total_delayed": "bigint",
    "avg_delay": "double",
    "total_alerts": "bigint",
    "min_threshold": "bigint",
}

_CHARTS = {
    ORDERS.name: "orders_time_series",
    DELAYS.name: "delays_by_supplier",
    ALERTS.name: "alerts_by_sku",
}


def supplier_totals(orders: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum each supplier's order count and quantity across all dates."""
    return orders.groupBy(*scope, "supplier").agg(
        F.sum("total_orders").alias("supplier_orders"),
        F.sum("total_qty").alias("supplier_qty"),
    )


def with_supplier_average(totals: DataFrame) -> DataFrame:
    """Add ``avg_per_supplier``, the mean order count, to every row of :func:`supplier_totals`."""
    return totals.withColumn(
        "avg_per_supplier", totals.agg(F.avg("supplier_orders")).scalar()
    )


def compute_kpis(
    gold: Mapping[Metric, DataFrame], groups: DataFrame | None = None
) -> DataFrame:
    """Compute KPIs from the given Gold tables, as a single row or one row per row of ``groups``.

    ``avg_delay`` is the unweighted mean of the per-supplier means, so every supplier counts equally
    regardless of volume. For empty input, totals are 0 and the other KPIs are null.
    """
    group_cols = [] if groups is None else groups.columns
    kpi_exprs = {
        ORDERS: [
            total("supplier_orders").alias("total_orders"),
            total("supplier_qty").alias("total_qty"),
            F.avg("supplier_orders").alias("avg_per_supplier"),
        ],
        DELAYS: [
            total("delayed_orders").alias("total_delayed"),
            F.avg("avg_delay_days").alias("avg_delay"),
        ],
        ALERTS: [
            total("low_stock_alerts").alias("total_alerts"),
            F.min("min_threshold").alias("min_threshold"),
        ],
    }
    metric_dfs = [
        supplier_totals(df, group_cols) if metric == ORDERS else df
        for metric, df in gold.items()
    ]
    df = union_all(metric_dfs if groups is None else [*metric_dfs, groups])
    return df.groupBy(*group_cols).agg(
        *(expr for metric in gold for expr in kpi_exprs[metric])
    )


def rank_suppliers_by_delays(delays: DataFrame) -> DataFrame:
    """Rank the suppliers in the delay table by their number of delays."""
    return with_rank_by_count(delays, "delayed_orders")


def build_chart_data(gold: Mapping[Metric, DataFrame]) -> DataFrame:
    """Return the data for the order time series and the delay and alert bar charts, in display order."""
    points = stack_metrics(gold, "chart").replace(_CHARTS, subset="chart")
    delay_count = F.when(F.col("chart") == _CHARTS[DELAYS.name], F.col("event_count"))
    return points.select(
        "chart", "name", "date", "event_count", "total_qty", "min_threshold"
    ).orderBy("chart", delay_count.desc(), "name", "date")
