"""Gold metrics: orders per supplier and day, delays per supplier, and low-stock alerts per SKU."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import total
from waybill.functions.frames import union_all
from waybill.functions.times import as_instant, delay_days, utc_date
from waybill.operators.silver import is_type, filter_by_type
from waybill.schemas import ALERTS, DELAYS, METRICS, ORDERS, Metric

STACKED_MEASURES = ("event_count", *(metric.measure_column for metric in METRICS))

# Each metric's aggregate expression, over the events that match ``condition``.
_MEASURES = {
    ORDERS: lambda events, condition: total(F.when(condition, F.col("qty"))),
    DELAYS: lambda events, condition: F.avg(F.when(condition, delay_days(events))),
    ALERTS: lambda events, condition: F.min(F.when(condition, F.col("threshold"))),
}


def aggregate_metric(
    silver: DataFrame, metric: Metric, scope: Sequence[str] = ()
) -> DataFrame:
    """Build one Gold table with the metric's event count and measure per supplier or SKU.

    Orders are always grouped by ``date``, the UTC event date. ``scope`` adds grouping keys, such as ``date``
    or ``ingest_date``. Null names form their own group. Delays of unknown duration are counted but not averaged.
    Timestamps may be strings or already parsed.
    """
    date_keys = ["date"] if metric.always_daily else []
    group_keys = list(dict.fromkeys([*scope, metric.catalog.event_field, *date_keys]))
    events = filter_by_type(silver, metric.event_type)
    if "date" in group_keys and "date" not in events.columns:
        events = events.withColumn("date", utc_date(as_instant(events, "timestamp")))
    return events.groupBy(*group_keys).agg(
        F.count("*").alias(metric.count_column),
        _MEASURES[metric](events, F.lit(True)).alias(metric.measure_column),
    )


def available_metrics(silver: DataFrame) -> list[Metric]:
    """Return the metrics whose input columns are all present in ``silver``."""
    available_cols = set(silver.columns)
    return [metric for metric in METRICS if available_cols >= set(metric.inputs)]


def to_gold(silver: DataFrame, scope: Sequence[str] = ()) -> dict[Metric, DataFrame]:
    """Build every Gold table whose input columns are present in ``silver``."""
    return {
        metric: aggregate_metric(silver, metric, scope)
        for metric in available_metrics(silver)
    }


def aggregate_all_metrics(silver: DataFrame, scope: str) -> DataFrame:
    """Compute all :func:`to_gold` tables in one scan of stored Silver. Extract each with :func:`select_metric`.

    Events that match no metric are also counted, in one row per ``scope`` value with a null ``gold_table``.
    """
    conditions = {
        metric: is_type(metric.event_type) for metric in available_metrics(silver)
    }

    def case_by_metric(
        value_fn: Callable[[Metric], Column | str | None], dtype: str
    ) -> Column:
        return F.coalesce(
            *(F.when(cond, value_fn(metric)) for metric, cond in conditions.items()),
            F.lit(None)
        ).cast(dtype)

    group_keys = {
        "gold_table": case_by_metric(lambda metric: metric.name, "string"),
        "name": case_by_metric(
            lambda metric: F.col(metric.catalog.event_field), "string"
        ),
        "date": case_by_metric(
            lambda metric: F.col("date") if metric.always_daily else None, "date"
        ),
        scope: F.col(scope),
    }
    measures = (
        _MEASURES[metric](silver, cond).alias(metric.measure_column)
        for metric, cond in conditions.items()
    )
    grouped = silver.groupBy(*(key.alias(name) for name, key in group_keys.items()))
    return grouped.agg(F.count("*").alias("event_count"), *measures)


def select_metric(metrics_df: DataFrame, metric: Metric) -> DataFrame:
    """Select one metric's rows from the output of :func:`aggregate_all_metrics`."""
    column_mapping = {
        "name": metric.catalog.event_field,
        "event_count": metric.count_column,
    }
    return metrics_df.filter(F.col("gold_table") == metric.name).withColumnsRenamed(
        column_mapping
    )


def stack_metrics(tables: Mapping[Metric, DataFrame], label_col: str) -> DataFrame:
    """Union Gold or fact tables into one long table, with each row's metric name in ``label_col``.

    Equivalent columns are renamed to the shared names ``name``, ``owner_id`` and ``event_count``.
    """
    return union_all(
        df.withColumn(label_col, F.lit(metric.name)).withColumnsRenamed(
            {
                metric.catalog.event_field: "name",
                metric.catalog.owner_column: "owner_id",
                metric.count_column: "event_count",
            }
        )
        for metric, df in tables.items()
    )
