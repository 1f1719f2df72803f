import pytest

from tests.builders import (
    alert,
    at,
    bronze,
    day,
    make_delay_event,
    make_df,
    make_datetime,
    order,
)
from tests.comparison import assert_rows_equal, collect_rows
from waybill.operators.silver import (
    clean_events,
    deduplicate_by_key,
    with_time_rank,
    find_invalid_timestamps,
    to_silver,
)

MINIMAL_SCHEMA = {"event_id": "string", "event_type": "string", "timestamp": "string"}


def test_accepts_input_with_only_required_columns(spark):
    silver_df = to_silver(
        make_df(
            spark,
            MINIMAL_SCHEMA | {"event_id": "bigint"},
            [(1, "order_created", at(1, "20:18:02.761102"))],
        )
    )
    assert dict(silver_df.dtypes) == MINIMAL_SCHEMA | {
        "timestamp": "timestamp",
        "date": "date",
    }
    assert_rows_equal(
        silver_df, [("1", "order_created", make_datetime(1, "20:18:02.761102"), day(1))]
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="event_id, timestamp$"):
        to_silver(make_df(spark, {"event_type": "string", "other": "string"}, []))


def test_drops_rows_with_null_required_fields_but_keeps_empty_strings_and_invalid_timestamps(
    spark,
):
    bronze_df = bronze(
        spark,
        order(None, event_id="no time"),
        order(at(1), event_id=None),
        order(at(1), event_id="no type") | {"event_type": None},
        order(at(1), event_id="") | {"event_type": ""},
        order("junk", event_id="unreadable"),
    )
    assert collect_rows(to_silver(bronze_df), "event_id", "date") == [
        ("", day(1)),
        ("unreadable", None),
    ]
    assert collect_rows(clean_events(bronze_df), "event_id") == [("",)]
    assert collect_rows(
        find_invalid_timestamps(bronze_df), "event_id", "timestamp"
    ) == [("unreadable", "junk")]


def test_removes_duplicates_but_keeps_distinct_events_with_same_id(spark):
    event = order(at(1), qty=10)
    bronze_df = bronze(
        spark,
        event,
        event,
        event | {"timestamp": "2026-03-01T07:00:00-03:00", "ingest_date": day(2)},
        event | {"qty": 5},
    )
    assert collect_rows(to_silver(bronze_df), "qty") == [(5,), (10,)]
    assert collect_rows(
        to_silver(bronze_df, ["ingest_date"]), "ingest_date", "qty"
    ) == [(day(1), 5), (day(1), 10), (day(2), 10)]


def test_to_silver_is_idempotent_and_preserves_extra_columns(spark):
    bronze_df = bronze(
        spark, order(at(1)), make_delay_event(at(1), at(2), "soon"), alert(at(1))
    )
    silver_df = to_silver(bronze_df.selectExpr("*", "'north' AS dock"))
    assert collect_rows(silver_df, "dock") == [("north",)] * 3
    assert_rows_equal(to_silver(silver_df), collect_rows(silver_df))


def test_deduplicate_by_key_keeps_earliest_event_and_breaks_ties_with_nulls_last(spark):
    candidates = [
        order("junk", "A"),
        order(at(2), "A"),
        order(at(1), None),
        order(at(1), "b"),
        order(at(1), "C"),
    ]
    silver_df = to_silver(
        bronze(spark, *(row | {"event_id": "same"} for row in candidates))
    )
    assert collect_rows(
        deduplicate_by_key(silver_df), "timestamp", "supplier", "dropped"
    ) == [(make_datetime(1), "C", 4)]


def test_equal_timestamps_share_a_rank_and_nulls_rank_last(spark):
    timestamps = ["junk", at(9), at(1), "2026-03-01T07:00:00-03:00", ""]
    silver_df = to_silver(
        bronze(
            spark, *(order(timestamp, qty=n) for n, timestamp in enumerate(timestamps))
        )
    )
    assert collect_rows(with_time_rank(silver_df), "qty", "position") == [
        (0, 4),
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
