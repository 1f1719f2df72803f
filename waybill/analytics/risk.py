"""Operational risk grading, kept rule-based so that every grade is explainable."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import delay_days
from waybill.operators.silver import is_type, filter_by_type
from waybill.schemas import INVENTORY_LOW, ORDER_CREATED, ORDER_DELAYED


@dataclass(frozen=True)
class Rule:
    """A SQL condition over the columns of :func:`compute_risk_signals`, and the points it adds when it matches."""

    name: str
    condition: str
    points: int


# Minimum event counts keep one bad day from flagging a small supplier. Comparing those counts with
# order volume keeps a large supplier from being flagged for its size alone.
DEFAULT_RULES = (
    Rule("often_delayed", "delays >= 5 AND delays >= 0.5 * orders", 25),
    Rule("long_delays", "delays >= 3 AND mean_delay_days >= 5", 20),
    Rule("often_low_on_stock", "alerts >= 5 AND alerts >= 0.5 * orders", 20),
    Rule(
        "delays_rising",
        "recent_delays >= 3 AND recent_delays >= 2 * previous_delays",
        10,
    ),
    Rule(
        "alerts_rising",
        "recent_alerts >= 3 AND recent_alerts >= 2 * previous_alerts",
        10,
    ),
    Rule(
        "late_while_low",
        "least(recent_delays, recent_alerts) >= greatest(2, 0.5 * recent_orders)",
        15,
    ),
)

# Minimum score for each grade, in descending order.
GRADE_THRESHOLDS = {"critical": 65, "high": 45, "medium": 20, "low": 0}


def compute_risk_signals(
    events: DataFrame, as_of_date: date, recent_days: int = 7
) -> DataFrame:
    """Aggregate events per supplier and per SKU in one pass, up to ``as_of_date`` and for the last two periods.

    Events dated after ``as_of_date`` are attributed to clock errors and excluded.
    """
    period = F.floor(F.datediff(F.lit(as_of_date), "date") / recent_days)
    event_types = {
        "orders": ORDER_CREATED,
        "delays": ORDER_DELAYED,
        "alerts": INVENTORY_LOW,
    }
    period_filters = {
        "": F.lit(True),
        "recent_": F.col("period") == 0,
        "previous_": F.col("period") == 1,
    }
    counts = (
        F.count_if(is_type(event_type) & in_period).alias(prefix + name)
        for prefix, in_period in period_filters.items()
        for name, event_type in event_types.items()
    )
    return (
        filter_by_type(events, *event_types.values())
        .filter(F.col("date") <= as_of_date)
        .withColumns(
            {
                "period": period,
                "days": F.when(is_type(ORDER_DELAYED), delay_days(events)),
            }
        )
        .selectExpr(
            "stack(2, 'supplier', supplier, 'sku', sku) AS (kind, name)",
            "event_type",
            "period",
            "days",
        )
        .filter("name <> ''")
        .groupBy("kind", "name")
        .agg(*counts, F.avg("days").alias("mean_delay_days"))
    )


def assign_risk_grades(
    signals: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``risk_score`` (total points of the matching rules), ``risk_grade`` and ``reasons`` (their names)."""
    score = sum(
        (F.when(F.expr(rule.condition), rule.points).otherwise(0) for rule in rules),
        F.lit(0),
    )
    reasons = F.concat_ws(
        ",", *(F.when(F.expr(rule.condition), rule.name) for rule in rules)
    )
    grade = F.coalesce(
        *(
            F.when(F.col("risk_score") >= min_score, name)
            for name, min_score in GRADE_THRESHOLDS.items()
        )
    )
    return signals.withColumn("risk_score", score).withColumns(
        {"risk_grade": grade, "reasons": reasons}
    )
