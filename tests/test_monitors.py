"""Test that each streaming monitor matches its batch result regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    BOUNDARY_TIMESTAMPS,
    RAW_BRONZE_SCHEMA,
    alert,
    at,
    day,
    make_delay_event,
    make_datetime,
    order,
    append_messages,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.faults import list_data_files, stopped_at
from waybill.queries.sql import load_sql
from waybill.sources.dataset import read_tables, stream_table
from waybill.streaming.episodes import AlertEpisodes
from waybill.streaming.figures import DelayWindows, LiveKpis, OrderStatus, TopicHealth
from waybill.streaming.notices import DelaysAboveBaseline, OrderDelayPairs

FEEDS = {
    LiveKpis: "topic_messages",
    OrderStatus: "topic_messages",
    TopicHealth: "topic_messages",
    DelaysAboveBaseline: "topic_messages",
    DelayWindows: "bronze_events",
    AlertEpisodes: "bronze_events",
    OrderDelayPairs: "bronze_events",
}


def run_monitor_to_completion(monitor, data_dir):
    source_name = FEEDS[type(monitor)]
    start_query = (
        monitor.watch_topic if source_name == "topic_messages" else monitor.watch
    )
    start_query(
        stream_table(monitor.lake.spark, str(data_dir), source_name)
    ).awaitTermination()


@pytest.mark.parametrize("kind", FEEDS, ids=lambda kind: kind.name)
def test_result_is_independent_of_batching_and_batch_replay(
    spark, lake, tmp_path, awkward_dir, kind
):
    monitor = (
        kind(lake, read_tables(spark, awkward_dir))
        if kind is DelaysAboveBaseline
        else kind(lake)
    )
    source_table = pq.read_table(Path(awkward_dir, f"{FEEDS[kind]}.parquet"))
    source_dir = tmp_path / f"{FEEDS[kind]}.parquet"
    source_dir.mkdir()

    def write_and_process_batch(batch_id):
        pq.write_table(
            source_table.take(list(range(batch_id, len(source_table), 3))),
            source_dir / f"{batch_id}.parquet",
        )
        run_monitor_to_completion(monitor, tmp_path)

    write_and_process_batch(0)
    with stopped_at(kind.name, after=lambda df: df.limit(5)):
        write_and_process_batch(1)
    write_and_process_batch(2)
    assert_matches_sql(monitor.read(), awkward_dir, load_sql(f"stream_{kind.name}"))


def test_late_alert_merges_two_episodes_without_leaving_stale_rows(lake, tmp_path):
    monitor = AlertEpisodes(lake)
    start = (1, "20:00:00")
    middle = (2, "02:00:00")
    end = (2, "08:00:00")
    after_gap = (2, "14:00:00.000001")
    for batch_id, times in enumerate([[start, end, after_gap], [middle]]):
        alerts = [alert(at(*time), threshold=10 - batch_id) for time in times]
        write_table(
            tmp_path / f"bronze_events.parquet/{batch_id}.parquet",
            RAW_BRONZE_SCHEMA,
            alerts,
        )
        run_monitor_to_completion(monitor, tmp_path)
    merged_episode = ("K", make_datetime(*start), make_datetime(*end), 3, 9)
    separate_episode = (
        "K",
        make_datetime(*after_gap),
        make_datetime(*after_gap),
        1,
        10,
    )
    assert_rows_equal(monitor.read(), [merged_episode, separate_episode])


@pytest.mark.parametrize(
    "kind", [AlertEpisodes, OrderDelayPairs], ids=lambda kind: kind.name
)
def test_monitor_handles_boundary_timestamps(lake, tmp_path, kind):
    rows = [
        row
        for time in BOUNDARY_TIMESTAMPS
        for row in (alert(time), order(time), make_delay_event(time, None, None))
    ]
    write_table(
        tmp_path / "bronze_events.parquet",
        RAW_BRONZE_SCHEMA,
        [row | {"order_id": "o"} for row in rows],
    )
    monitor = kind(lake)
    run_monitor_to_completion(monitor, tmp_path)
    assert monitor.read().count() == 2


def test_kpi_totals_are_zero_before_first_event(lake):
    assert_rows_equal(LiveKpis(lake).read(), [(0, 0, None, 0, None, 0, None)])


def test_unused_alert_quantities_do_not_overflow(lake, tmp_path):
    append_messages(
        tmp_path / "topic_messages.parquet",
        0,
        1,
        alert(at(1), qty=2**63 - 1),
        alert(at(1), qty=1),
    )
    monitor = LiveKpis(lake)
    run_monitor_to_completion(monitor, tmp_path)
    assert_rows_equal(monitor.read(), [(0, 0, None, 0, None, 2, 10)])


def test_outlier_timestamp_does_not_trigger_full_episode_scan(lake, tmp_path):
    monitor = AlertEpisodes(lake)
    write_table(
        tmp_path / "bronze_events.parquet/0.parquet",
        RAW_BRONZE_SCHEMA,
        [alert(at(1)), alert(at(20))],
    )
    run_monitor_to_completion(monitor, tmp_path)
    # Deliberately corrupt this partition so that any read of it fails.
    for file in list_data_files(monitor.table, day(1)):
        file.write_bytes(b"not Parquet")
    alerts = [alert("1970-01-01T00:00:00Z"), alert(at(20))]
    write_table(tmp_path / "bronze_events.parquet/1.parquet", RAW_BRONZE_SCHEMA, alerts)
    run_monitor_to_completion(monitor, tmp_path)
    assert_rows_equal(monitor.table.read([day(20)]).select("alerts"), [(2,)])
