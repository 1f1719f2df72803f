"""Shared aggregate expressions. All combine map-side, so a hot key shuffles only one row per task."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def min_row(*columns: str) -> Column:
    """Return the group's first row as a struct, ordered by ``columns`` ascending with nulls last."""
    sort_keys = (f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
    return F.expr(f"min(struct({', '.join(sort_keys)}))")


def latest_non_null(col_name: str) -> Column:
    """Return the latest non-null value of ``col_name``, breaking timestamp ties by the greatest value."""
    return F.max(F.when(F.isnotnull(col_name), F.struct("timestamp", col_name)))[
        col_name
    ]


def weighted_delay_days() -> Column:
    """Average the daily means in the delay facts, weighted by each day's delay count."""
    return F.expr(
        "try_divide(double(sum(avg_delay_days * delayed_orders)), sum(delayed_orders))"
    )
