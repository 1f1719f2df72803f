"""Process each ingest date independently and report its dashboard data and per-stage row counts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators import dashboard
from waybill.operators.silver import is_complete, require_columns
from waybill.plans.transform import layer_row_counts, write_gold, write_silver
from waybill.schemas import EVENT_SCHEMA, METRICS
from waybill.session import run_in_parallel
from waybill.sources.lake import Lake
from waybill.sources.scratch import snapshot, temporary_snapshots
from waybill.sources.table import Day


def transform_arrival_days(lake: Lake, bronze: DataFrame) -> None:
    """Write Silver and Gold for every ingest date in ``bronze`` in one job, overwriting previous output.

    Dates are deduplicated independently, so an event ingested on two dates is counted in both.
    """
    layers = lake.by_arrival_day

    def write_intake_counts() -> dict[Day, bool]:
        """Write the row counts per ingest date and return whether each date has any complete rows."""
        count_exprs = F.count("*").alias("bronze_rows"), F.count_if(
            ~is_complete()
        ).alias("incomplete_rows")
        intake_counts = snapshot(
            require_columns(bronze).groupBy("ingest_date").agg(*count_exprs)
        )
        lake.intake.replace_partitions(intake_counts)
        return dict(
            intake_counts.selectExpr(
                "string(ingest_date)", "bronze_rows > incomplete_rows"
            ).collect()
        )

    with temporary_snapshots(lake.spark):
        days = run_in_parallel(
            lake.spark,
            {
                "silver": partial(write_silver, layers, bronze),
                "days": write_intake_counts,
            },
        )["days"]
        layers.silver.clear([day for day, has_events in days.items() if not has_events])
        write_gold(
            layers,
            layers.silver.read(days).drop(*(set(EVENT_SCHEMA) - set(bronze.columns))),
            days,
        )


def stage_counts(lake: Lake) -> DataFrame:
    """Count the rows read, dropped as incomplete or duplicate, and written to Silver and Gold per ingest date."""
    layer_count_cols = ["silver_rows", *(metric.rows_column for metric in METRICS)]
    daily_counts = lake.intake.read().join(
        layer_row_counts(lake.by_arrival_day), "ingest_date", "left"
    )
    return daily_counts.fillna(0, layer_count_cols).selectExpr(
        "ingest_date",
        "bronze_rows",
        "incomplete_rows",
        "bronze_rows - incomplete_rows - silver_rows AS repeated_rows",
        *layer_count_cols,
    )


def day_kpis(lake: Lake, day: date | None = None) -> DataFrame:
    """Return KPIs for each processed ingest date. If ``day`` is given, only its partitions are read."""
    days = day and [day]
    gold = {
        metric: table.read(days) for metric, table in lake.by_arrival_day.gold.items()
    }
    return dashboard.compute_kpis(
        gold, groups=lake.intake.read(days).select("ingest_date")
    )


def day_charts(lake: Lake, day: date) -> DataFrame:
    """Return the data for the three charts of one ingest date, reading only that date's partitions."""
    return dashboard.build_chart_data(
        {
            metric: table.read([day])
            for metric, table in lake.by_arrival_day.gold.items()
        }
    )
