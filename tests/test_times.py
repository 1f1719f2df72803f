from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import collect_rows
from waybill.functions.times import (
    as_instant,
    delay_days,
    format_instant,
    parse_instant,
    parse_instant_strict,
    utc_date,
    week_start,
)

VALID_TIMESTAMPS = {
    "2025-09-17T10:00:00.761102+00:00": datetime(2025, 9, 17, 10, 0, 0, 761102),
    "2025-09-17T10:00:00.123456789+00:00": datetime(2025, 9, 17, 10, 0, 0, 123456),
    "2025-09-17T10:00:00.5Z": datetime(2025, 9, 17, 10, 0, 0, 500000),
    "2025-09-17T22:30:00-03:00": datetime(2025, 9, 18, 1, 30),
    "2025-09-17T22:30:00-0300": datetime(2025, 9, 18, 1, 30),
    "2025-09-17T22:30:00-00:30": datetime(2025, 9, 17, 23),
    "2024-02-29T18:00:00+18:00": datetime(2024, 2, 29),
    "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
    "1969-12-31T23:59:59.999999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
}
INVALID_TIMESTAMPS = [
    "",
    "junk",
    "1777669687459",
    "2025-09-17",
    "2025-09-17T10:00:00",
    "2025-09-17 10:00:00Z",
    "2025-09-17T10:00Z",
    "2025-09-17T10:00:00z",
    "2025-09-17T10:00:00.Z",
    "2025-09-17T10:00:00.1234567891Z",
    "2025-09-17T10:00:00+03",
    "2025-09-17T10:00:00+18:01",
    "2025-09-17T10:00:00+03:60",
    "2025-09-17T10:00:00Z\n",
    " 2025-09-17T10:00:00Z",
    "2025-09-17T24:00:00Z",
    "2025-09-17T23:59:60Z",
    "2025-02-29T10:00:00Z",
    "2025-13-01T10:00:00Z",
    "0000-01-01T00:00:00Z",
]


def make_text_df(spark, values):
    return make_df(spark, {"text": "string"}, [(value,) for value in values])


def test_parse_instant_accepts_only_iso_8601_with_offset(spark):
    parsed = make_text_df(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None]).select(
        "text", parse_instant("text")
    )
    assert dict(collect_rows(parsed)) == VALID_TIMESTAMPS | dict.fromkeys(
        [*INVALID_TIMESTAMPS, None]
    )


def test_strict_parsing_allows_null_and_raises_with_invalid_value(spark):
    assert collect_rows(
        make_text_df(spark, [None]).select(parse_instant_strict("text"))
    ) == [(None,)]
    with pytest.raises(PySparkException, match="junk"):
        make_text_df(spark, ["junk"]).select(parse_instant_strict("text")).collect()


def test_format_and_parse_round_trip(spark):
    round_tripped = make_text_df(spark, VALID_TIMESTAMPS).select(
        "text", parse_instant(format_instant(parse_instant("text")))
    )
    assert dict(collect_rows(round_tripped)) == VALID_TIMESTAMPS


def test_utc_date_extracts_date_in_utc(spark):
    dates = make_text_df(spark, VALID_TIMESTAMPS).select(
        "text", utc_date(parse_instant("text"))
    )
    assert dict(collect_rows(dates)) == {
        text: timestamp.date() for text, timestamp in VALID_TIMESTAMPS.items()
    }


def test_weeks_start_on_monday(spark):
    sunday_and_monday = make_df(
        spark, {"day": "date"}, [(date(2026, 3, 8),), (date(2026, 3, 9),)]
    )
    assert collect_rows(sunday_and_monday.select(week_start("day"))) == [
        (date(2026, 3, 2),),
        (date(2026, 3, 9),),
    ]


def test_as_instant_converts_supported_types_and_rejects_others(spark):
    df = spark.sql(
        """SELECT '2026-03-08T02:30:00.000001Z' AS text, TIMESTAMP '2026-03-08 02:30:00.000001Z' AS typed,
                  TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS zoneless, 1772937000000001999 AS nanoseconds"""
    )
    expected = datetime(2026, 3, 8, 2, 30, 0, 1)
    assert collect_rows(df.select(*(as_instant(df, name) for name in df.columns))) == [
        (expected,) * 4
    ]
    with pytest.raises(TypeError, match="not a time"):
        as_instant(df.withColumn("flag", F.lit(True)), "flag")


def test_delay_days_truncates_elapsed_days_toward_zero(spark):
    expected = {
        "2026-03-08T01:00:00Z": 0,
        "2026-03-09T22:00:00Z": 1,
        "2026-03-09T22:59:59.999999Z": 1,
        "2026-03-09T23:00:00Z": 2,
        "2026-03-07T21:00:00Z": 0,
        "2026-03-06T11:00:00Z": -1,
        "soon": None,
    }
    delays = make_text_df(spark, expected).selectExpr(
        "'2026-03-07T23:00:00Z' AS old_delivery", "text AS new_delivery"
    )
    assert (
        dict(collect_rows(delays.select("new_delivery", delay_days(delays))))
        == expected
    )
