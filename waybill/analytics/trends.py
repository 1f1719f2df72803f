"""Trend analysis over the daily fact tables.

A supplier or SKU has at most one fact row per day, so window sizes are bounded by the number of days,
regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.aggregates import total, weighted_delay_days
from waybill.functions.frames import union_all
from waybill.functions.times import week_start
from waybill.operators.ordered import with_rank_by_count
from waybill.operators.serving import Tables, facts_with_names
from waybill.operators.star import with_dimension_name
from waybill.schemas import ALERTS, DELAYS, ORDERS, SUPPLIERS


def compute_rolling_orders(orders: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per supplier, with running totals and growth over the previous seven days."""
    supplier_window = Window.partitionBy("supplier_id").orderBy("day")

    def sum_orders_between(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("orders").over(supplier_window.rowsBetween(start, end)), F.lit(0)
        )

    # Explode each row to fill the missing days before the next one, so all windows share one shuffle.
    gap = F.coalesce(F.datediff(F.lead("day").over(supplier_window), "day"), F.lit(1))
    series = (
        orders.withColumn("gap", gap)
        .selectExpr("*", "explode(sequence(0, gap - 1)) AS since")
        .selectExpr(
            "supplier_id",
            "date_add(day, since) AS day",
            "if(since = 0, total_orders, 0L) AS orders",
        )
    )
    totals = {
        "orders_to_date": sum_orders_between(Window.unboundedPreceding, 0),
        "orders_7d": sum_orders_between(-6, 0),
        "previous_7d": sum_orders_between(-13, -7),
    }
    return series.withColumns(totals).selectExpr(
        "*", "try_divide(orders_7d - previous_7d, previous_7d) AS growth"
    )


def detect_volume_spikes(
    orders: DataFrame, days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days when a supplier's order count has a z-score above ``z_threshold`` against the previous ``days``.

    Missing days count as 0. The comparison uses integer arithmetic, so rounding cannot flag a z-score of
    exactly ``z_threshold``.
    """
    baseline_window = (
        Window.partitionBy("supplier_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    count = F.col("total_orders").cast("decimal(15,0)")
    first_eligible_day = orders.select(F.date_add(F.min("day"), days)).scalar()
    # For n days, "excess" is n times the deviation from the mean and "spread" is n squared times the variance.
    return (
        orders.withColumns(
            {
                "sum": F.sum(count).over(baseline_window),
                "squares": F.sum(count * count).over(baseline_window),
            }
        )
        .withColumns(
            {
                "excess": days * count - F.col("sum"),
                "spread": F.expr(f"{days} * squares - sum * sum"),
            }
        )
        .filter(F.col("day") >= first_eligible_day)
        .filter(
            f"spread > 0 AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
        )
        .selectExpr(
            "supplier_id",
            "day",
            "total_orders",
            f"double(sum) / {days} AS baseline_mean",
            f"sqrt(spread) / {days} AS baseline_sd",
            "excess / sqrt(spread) AS z_score",
        )
    )


def rank_weekly_delays(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` suppliers by delay count, including ties, with their previous week's rank."""
    weekly = (
        facts_with_names(tables, DELAYS)
        .groupBy(week_start("day").alias("week"), "supplier")
        .agg(
            F.sum("delayed_orders").alias("delayed_orders"),
            weighted_delay_days().alias("avg_delay_days"),
        )
    )
    ranked = with_rank_by_count(weekly, "delayed_orders", ["week"])
    previous_week_window = (
        Window.partitionBy("supplier").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    return (
        ranked.withColumn(
            "previous_position", F.min("position").over(previous_week_window)
        )
        .filter(F.col("position") <= top_n)
        .select(
            "week",
            "supplier",
            "position",
            "delayed_orders",
            "avg_delay_days",
            "previous_position",
        )
    )


def compute_monthly_delay_rates(tables: Tables) -> DataFrame:
    """Compute delays per order and the weighted and unweighted mean delay for each supplier and month."""
    monthly = (
        union_all([tables[ORDERS.fact_table], tables[DELAYS.fact_table]])
        .groupBy("supplier_id", F.trunc("day", "month").alias("month"))
        .agg(
            total("total_orders").alias("total_orders"),
            total("delayed_orders").alias("delayed_orders"),
            F.try_divide(total("delayed_orders"), F.sum("total_orders")).alias(
                "delays_per_order"
            ),
            F.expr(
                "try_divide(double(sum(avg_delay_days)), count(avg_delay_days))"
            ).alias("unweighted_delay_days"),
            weighted_delay_days().alias("weighted_delay_days"),
        )
    )
    enriched = with_dimension_name(monthly, SUPPLIERS, tables[SUPPLIERS.table], "left")
    return enriched.select("supplier_id", "month", "supplier", *monthly.columns[2:])


def find_low_stock_streaks(tables: Tables) -> DataFrame:
    """Find streaks of two or more consecutive days on which a SKU raised low-stock alerts."""
    # Gaps and islands: the day minus its rank is constant within a streak, so it serves as the grouping key.
    streak_key = F.date_sub(
        "day", F.dense_rank().over(Window.partitionBy("sku").orderBy("day"))
    )
    latest_day = tables[ALERTS.fact_table].select(F.max("day")).scalar()
    return (
        facts_with_names(tables, ALERTS)
        .filter("low_stock_alerts > 0")
        .withColumn("run", streak_key)
        .groupBy(F.col("sku").alias("sku_code"), "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.expr("datediff(max(day), min(day)) + 1L").alias("days"),
            F.sum("low_stock_alerts").alias("alerts"),
            F.min("min_threshold").alias("min_threshold"),
        )
        .filter("days > 1")
        .withColumn("ongoing", F.col("last_day") == latest_day)
        .drop("run")
    )
