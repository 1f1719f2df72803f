"""Test streaming ingestion and refresh across micro-batches, interruptions and restarts."""

import os
import time
from pathlib import Path

import pytest

from tests.builders import at, bronze, day, order, append_messages
from tests.comparison import collect_rows
from tests.faults import stopped_at
from waybill.operators.serving import facts_with_names
from waybill.schemas import ORDERS
from waybill.sources.topic import TableTopic
from waybill.streaming.strict import StrictIngestion, Strictness


@pytest.fixture
def topic(tmp_path):
    return tmp_path / "topic"


def read_message_stream(lake, topic_path):
    return TableTopic(lake.spark, str(topic_path), files_per_batch=1).stream()


def collect_order_counts(lake):
    return collect_rows(
        facts_with_names(lake.read_warehouse(), ORDERS), "day", "total_orders"
    )


def test_strict_flushes_span_batches_and_survive_restart(lake, topic):
    ingestion = StrictIngestion(lake, Strictness(flush_size=3))
    valid_event = order(at(1))
    append_messages(topic, 0, 1, valid_event, valid_event, valid_event, valid_event)
    append_messages(
        topic, 10, 2, order("2026-03-01T10:00:00"), b"broken on purpose", valid_event
    )
    with stopped_at("rejects/records", after=lambda df: df.limit(1)):
        ingestion.run(read_message_stream(lake, topic))
    ingestion.run(read_message_stream(lake, topic))

    assert collect_rows(
        ingestion.flushes().drop("partition_no", "earliest_event", "latest_event")
    ) == [
        (0, 2, 3, 3, None, None),
        (3, 11, 3, 0, 10, "bad_timestamp"),
        (12, 12, 1, 1, None, None),
    ]
    assert collect_rows(lake.bronze.read(), "msg_offset") == [(0,), (1,), (2,), (12,)]
    rejected_rows = collect_rows(lake.rejected_records.read(), "position", "reason")
    assert rejected_rows == [
        (3, "refused_flush"),
        (10, "bad_timestamp"),
        (11, "malformed"),
    ]


def test_rejected_flush_fails_fast_when_configured(lake, topic):
    append_messages(topic, 5, 1, order(at(1)), b'{"qty": "x"}', order(at(1)))
    with pytest.raises(Exception, match="offset 6 of partition 0 is refused: bad_type"):
        StrictIngestion(lake, Strictness(flush_size=1, stop_at_refusal=True)).run(
            read_message_stream(lake, topic)
        )
    assert collect_rows(lake.bronze.read(), "msg_offset") == [(5,)]
