import json

import pytest

from tests.builders import (
    RAW_BRONZE_SCHEMA,
    REPAIR_SCHEMA,
    at,
    day,
    make_datetime,
    order,
    append_messages,
    write_lines,
    write_table,
)
from tests.comparison import collect_rows
from waybill.cli import main
from waybill.schemas import ORDERS
from waybill.sources.lake import Lake


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    return lambda *argv: main([str(arg) for arg in argv], spark)


def test_replayed_events_can_be_ingested_transformed_and_monitored(
    spark, tmp_path, run, capsys
):
    source_args = ["--lake", tmp_path / "source"]
    lake_args = ["--lake", tmp_path / "lake"]
    topic_args = ["--topic-table", tmp_path / "topic"]
    write_lines(tmp_path / "in/a.jsonl", order(at(1), "A", 4321), order(at(9), "A", 1))
    run("watch-landing", tmp_path / "in", *source_args, "--once")
    run("replay", *source_args, *topic_args, "--end", day(5))
    run("ingest", *lake_args, *topic_args, "--once")
    run("compact", *lake_args)
    run("transform", *lake_args, "--by", "arrival-day")
    [(ingest_date,)] = collect_rows(
        Lake(spark, lake_args[1]).bronze.read(), "ingest_date"
    )
    for command in (
        ["dashboard", ingest_date, *lake_args],
        ["monitor", "live_kpis", *lake_args, *topic_args, "--once"],
    ):
        capsys.readouterr()
        run(*command)
        assert "4321" in capsys.readouterr().out


def test_transforms_external_bronze_files_in_bulk_or_per_file(
    spark, lake, tmp_path, run
):
    duplicate_order = order(at(1), "A", 5)
    write_table(
        tmp_path / "old/events_2026-03-01.parquet",
        RAW_BRONZE_SCHEMA,
        [duplicate_order, order("junk")],
    )
    write_table(
        tmp_path / "old/events_2026-03-02.parquet",
        RAW_BRONZE_SCHEMA,
        [duplicate_order, order(at(1), "A", 2)],
    )
    transform_args = ["transform", "--lake", lake.root, "--bronze", tmp_path / "old"]
    run(*transform_args)
    assert collect_rows(
        lake.facts[ORDERS].read(), "day", "total_orders", "total_qty"
    ) == [(day(1), 2, 7)]
    assert collect_rows(lake.rejected_events.read(), "timestamp", "ingest_date") == [
        ("junk", day(1))
    ]
    run(*transform_args, "--by", "file", "--output", tmp_path / "report")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report")), "silver_rows"
    ) == [(2,), (2,)]


def test_publish_reports_missing_database_url(tmp_path, run):
    with pytest.raises(SystemExit, match="DATABASE_URL"):
        run("publish", "--lake", tmp_path)


def test_query_parameters_can_be_set(spark, tmp_path, run, awkward_dir):
    run(
        "query",
        "top_delayed_suppliers",
        awkward_dir,
        "--set",
        "count=2",
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2
    with pytest.raises(SystemExit, match="it has: count"):
        run("query", "top_delayed_suppliers", awkward_dir, "--set", "limit=2")


def test_landing_files_load_into_fact_tables_and_can_be_corrected(lake, tmp_path, run):
    write_lines(tmp_path / "in/a.jsonl", order(at(1), "Acme", 1), "broken on purpose")
    repair = ("a.jsonl", 2, 1, make_datetime(9), json.dumps(order(at(1), "acme", 2)))
    write_table(tmp_path / "repairs.parquet", REPAIR_SCHEMA, [repair])
    run("watch-landing", tmp_path / "in", "--lake", lake.root, "--once")
    run("load-silver", "--lake", lake.root, "--day", day(1))
    run("repair", tmp_path / "repairs.parquet", "--lake", lake.root)
    run("merge-spellings", "--lake", lake.root)
    assert collect_rows(
        lake.facts[ORDERS].read(), "supplier_id", "total_orders", "total_qty"
    ) == [(1, 2, 3)]


def test_ingest_supports_strict_mode(lake, tmp_path, run):
    append_messages(
        tmp_path / "topic", 0, 1, order(at(1)), b"broken on purpose", order(at(1))
    )
    run(
        "ingest",
        "--lake",
        lake.root,
        "--topic-table",
        tmp_path / "topic",
        "--once",
        "--flush-size",
        2,
    )
    assert collect_rows(lake.bronze.read(), "msg_offset") == [(2,)]
