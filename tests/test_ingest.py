import json
import os
from unittest.mock import MagicMock

import pytest

from tests.builders import at, day, events, make_df, make_datetime, order
from tests.comparison import assert_rows_equal, collect_rows
from waybill.plans.shapes import (
    load_with_extra_fields,
    unpivot_extra_fields,
    map_keys_to_columns,
    unify_schemas,
)
from waybill.schemas import LINE_SCHEMA, MESSAGE_SCHEMA
from waybill.sources.topic import KafkaTopic, from_kafka


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "partition": "bigint",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    messages_df = from_kafka(
        make_df(spark, kafka_schema, [(b"ignored", b"{}", 3, 40, make_datetime(1))])
    )
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert_rows_equal(messages_df, [(3, 40, make_datetime(1), b"{}")])


def test_mixed_schemas_are_merged_into_one_wide_table(spark, tmp_path):
    raw_lines = [
        json.dumps(
            {
                "n": 1,
                "price": 2,
                "mixed": 7,
                "huge": 10**30,
                "sku": "a",
                "SKU": {"n": "x"},
            }
        ),
        '{"n": "dropped", "n": 2, "price": 2.5, "mixed": "7", "huge": 1, "sku": null, "SKU": {}, "rare.key": true}',
        "{}",
        "not JSON",
    ]
    lines_df = make_df(
        spark,
        LINE_SCHEMA,
        [
            (f"f{line_no}", line_no, make_datetime(1), text)
            for line_no, text in enumerate(raw_lines, 1)
        ],
    )
    fields_df = unify_schemas(lines_df, str(tmp_path / "wide"))
    assert collect_rows(fields_df) == [
        ("SKU", "object", 2, 2, 2),
        ("huge", "integer", 2, 2, 2),
        ("mixed", "string", 2, 2, 2),
        ("n", "integer", 2, 2, 2),
        ("price", "number", 2, 2, 2),
        ("rare.key", "boolean", 1, 1, 1),
        ("sku", "string", 2, 1, 2),
    ]
    wide_df = spark.read.parquet(str(tmp_path / "wide")).orderBy("line_no")
    assert wide_df.schema["sku_2"].metadata == {"key": "sku"}
    assert [
        tuple(row)
        for row in wide_df.select(
            "n", "price", "mixed", "huge", "SKU", "rare_key"
        ).collect()
    ] == [
        (1, 2.0, "7", str(10**30), '{"n":"x"}', None),
        (2, 2.5, "7", "1", "{}", True),
        (None, None, None, None, None, None),
    ]


def make_lines_df(spark, *raw_lines):
    return make_df(
        spark,
        LINE_SCHEMA,
        [
            ("f", line_no, make_datetime(1), text)
            for line_no, text in enumerate(raw_lines, 1)
        ],
    )


def test_wide_record_maps_every_key_to_a_column(spark, tmp_path):
    record = {f"key {n}": n for n in range(1005)}
    unify_schemas(make_lines_df(spark, json.dumps(record)), str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    row = wide_df.first()
    assert {
        key: row[name] for key, name in map_keys_to_columns(wide_df).items()
    } == record


def test_unknown_keys_propagate_to_silver_as_typed_columns(spark, tmp_path):
    json_prefix = json.dumps(order(at(1), event_id="e"))[:-1]
    json_suffixes = [
        ', "SKU": 9007199254740993, "price": 2, "date": {"a": [1.50, "\\u00e9 "]}}',
        ', "price": 2.0, "SKU": 9007199254740993, "date": {"a":[1.50,"\\u00e9 "]}}',
        ', "date": "first", "\\u0064ate": 1e2}',
        ', "unused": null}',
        "}",
    ]
    lines_df = make_lines_df(
        spark,
        *(json_prefix + suffix for suffix in json_suffixes),
        '{"qty": "x", "unsound": 1}',
    )
    silver_df = load_with_extra_fields(lines_df, str(tmp_path))
    assert collect_rows(
        unpivot_extra_fields(silver_df), "field", "number_value", "text_value"
    ) == [
        ("SKU", 2.0**53, None),
        ("date", None, "1e2"),
        ("date", None, '{"a":[1.50,"\\u00e9 "]}'),
        ("price", 2.0, None),
        (None, None, None),
    ]
    for layer, n_rows in (("bronze", 5), ("silver", 3)):
        stored_df = spark.newSession().read.parquet(str(tmp_path / layer))
        assert map_keys_to_columns(stored_df) == {
            "SKU": "SKU_2",
            "date": "date_2",
            "price": "price",
            "unused": "unused",
        }
        assert tuple(stored_df.selectExpr("count(*)", "max(SKU_2)").first()) == (
            n_rows,
            2**53 + 1,
        )


def test_kafka_topic_reads_from_earliest_offset_and_writes_without_keys(spark):
    mock_spark, mock_df = MagicMock(), MagicMock()
    topic = KafkaTopic(mock_spark, "broker:9092", "events", messages_per_batch=50)
    topic.stream()
    topic.publish(mock_df)
    reader = mock_spark.readStream.format
    writer = mock_df.select.return_value.write.format
    assert reader.call_args.args == writer.call_args.args == ("kafka",)
    expected = {
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 50,
    }
    assert (
        reader().options.call_args.kwargs.items()
        >= (expected | {"kafka.bootstrap.servers": "broker:9092"}).items()
    )
    assert writer().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "events",
    }
    assert make_df(spark, MESSAGE_SCHEMA, []).select(
        *mock_df.select.call_args.args
    ).columns == ["value"]
