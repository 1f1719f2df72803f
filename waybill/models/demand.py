"""Forecast daily order counts per supplier."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Half-life of the exponential decay applied to past days when estimating a supplier's level.
_HALF_LIFE_DAYS = 42


def forecast_orders(orders: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each supplier with earlier order facts, alongside the actuals.

    The expected count is the supplier's exponentially weighted level, counting days without orders as 0, times
    a weekday seasonality shared by all suppliers. The forecast is the median of a Poisson distribution with
    that mean, which is more accurate than the mean itself for low-volume suppliers.
    """
    history = orders.filter(F.col("day") < start)
    # Only one row per calendar day is collected to the driver.
    daily_totals = dict(history.groupBy("day").agg(F.sum("total_orders")).collect())
    seasonality = _weekday_means(daily_totals)
    exposure = sum(
        seasonality[day.weekday()] * 0.5 ** ((start - day).days / _HALF_LIFE_DAYS)
        for day in daily_totals
    )

    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "day") / _HALF_LIFE_DAYS)
    levels = history.groupBy("supplier_id").agg(
        (F.sum(weight * F.col("total_orders")) / (exposure or 1)).alias("level")
    )
    horizon = [start + timedelta(offset) for offset in range(days)]
    mean = F.col("level") * F.lit(seasonality)[F.weekday("day")]
    actuals = orders.filter(F.col("day").between(start, horizon[-1])).groupBy(
        "supplier_id", "day"
    )
    return (
        levels.withColumn("day", F.explode(F.lit(horizon)))
        .withColumn(
            "forecast_orders",
            F.greatest(F.floor(mean + 1 / 3), F.lit(0)).cast("double"),
        )
        .join(
            actuals.agg(F.sum("total_orders").alias("actual_orders")),
            ["supplier_id", "day"],
            "left",
        )
        .fillna(0, "actual_orders")
        .drop("level")
    )


def _weekday_means(daily_totals: dict[date, int]) -> list[float]:
    """Return the mean total per weekday, Monday first. Weekdays with no data fall back to the overall mean."""
    all_totals = list(daily_totals.values()) or [0]
    by_weekday = (
        [n for day, n in daily_totals.items() if day.weekday() == weekday]
        for weekday in range(7)
    )
    return [fmean(totals or all_totals) for totals in by_weekday]
