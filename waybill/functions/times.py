"""Timestamp, UTC date and duration helpers. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Units of time, in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO 8601 with a required offset. Spark's cast validates the date but also accepts many looser formats.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:?\d\d)\z"
)


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string with an offset, truncating to microseconds. Return null for invalid input."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_instant_strict(text: Column | str) -> Column:
    """Like :func:`parse_instant`, but fail the query on invalid input. Nulls are preserved."""
    parse_error = F.raise_error(
        F.concat(F.lit("not an ISO 8601 time with an offset: "), text)
    )
    return F.when(F.isnotnull(text), F.coalesce(parse_instant(text), parse_error))


def as_instant(df: DataFrame, col_name: str) -> Column:
    """Convert column ``col_name`` to a timestamp based on its data type.

    Strings are parsed and timestamps without a time zone are treated as UTC. Longs are treated as nanoseconds
    since the epoch, which is how Spark exposes nanosecond Parquet timestamps written by other tools.
    """
    match df.schema[col_name].dataType:
        case TimestampType() | NullType():
            return F.col(col_name).cast("timestamp")
        case StringType():
            return parse_instant(col_name)
        case TimestampNTZType():
            return F.concat(F.col(col_name).cast("string"), F.lit("Z")).cast(
                "timestamp"
            )
        case LongType():
            return F.timestamp_micros(floor_div(F.col(col_name), 1000))
        case other:
            raise TypeError(
                f"column {col_name} holds {other.simpleString()}, which is not a time"
            )


def format_instant(instant: Column) -> Column:
    """Format a timestamp as an ISO 8601 UTC string that round-trips through :func:`parse_instant`."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL '0.000001' SECOND")
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(instant: Column | str, width_micros: int) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``width_micros`` from the epoch."""
    return floor_div(F.unix_micros(instant), width_micros)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast(
            "int"
        )
    )


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Check whether ``date_col`` is between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    condition = F.lit(True)
    if start:
        condition &= F.col(date_col) >= start
    if end:
        condition &= F.col(date_col) <= end
    return condition


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def elapsed(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Return the time from ``start`` to ``end`` in units of ``unit_micros``, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(unit_micros)
    )


def delay_days(events: DataFrame) -> Column:
    """Return the delay between the old and new delivery times in full 24-hour periods, not calendar days."""
    return elapsed(
        as_instant(events, "old_delivery"),
        as_instant(events, "new_delivery"),
        MICROS_PER_DAY,
    )
