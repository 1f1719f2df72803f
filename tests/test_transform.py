from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    BOUNDARY_TIMESTAMPS,
    alert,
    at,
    bronze,
    day,
    make_delay_event,
    order,
    write_lines,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.faults import list_data_files, with_row_counter, stopped_at
from waybill.operators.serving import stack_facts
from waybill.plans.arrival_days import (
    day_charts,
    day_kpis,
    stage_counts,
    transform_arrival_days,
)
from waybill.plans.transform import (
    apply_arrivals,
    load_silver,
    rebuild,
    restate_orders,
    run_file_mode,
    write_gold,
    write_silver,
)
from waybill.plans.warehouse import load_gold
from waybill.queries import QUERIES
from waybill.schemas import ALERTS, DELAYS, ORDERS
from waybill.sources.dataset import LAYER_SETTING
from waybill.sources.lake import Lake

MIXED_EVENTS = [
    order(at(1), "A", 5),
    order("junk", "A", 7),
    make_delay_event(at(1), at(2), at(5), "B"),
    alert(at(2), "K", 12),
]
MIXED_FACTS = [
    ("orders_created", day(1), "A", 1, 5, None, None),
    ("orders_delayed", day(1), "B", 1, None, Decimal(3), None),
    ("inventory_alerts", day(2), "K", 1, None, None, 12),
]


def facts(lake):
    return stack_facts(lake.read_warehouse()).drop("id", "created_at")


def test_rerun_overwrites_only_affected_partitions(spark, lake):
    layers = lake.by_event_day
    write_silver(
        layers,
        bronze(
            spark, order(at(1), qty=1), alert(at(1)), order(at(2), qty=2), alert(at(2))
        ),
    )
    write_gold(layers, layers.silver.read())
    write_silver(layers, bronze(spark, order(at(2), qty=3)))
    write_gold(layers, layers.silver.read([day(2)]))
    assert collect_rows(layers.silver.read(), "date", "qty") == [
        (day(1), 1),
        (day(1), None),
        (day(2), 3),
    ]
    assert collect_rows(layers.gold[ALERTS].read(), "date") == [(day(1),)]
    assert collect_rows(layers.gold[ORDERS].read(), "date", "total_qty") == [
        (day(1), 1),
        (day(2), 3),
    ]


def test_time_ordered_silver_is_sorted_within_each_file(spark, lake):
    events = [
        (order, alert)[n % 2](at(1 + n % 3, f"{n * 7 % 24:02}:00:00"))
        for n in range(60)
    ]
    write_silver(lake.by_event_day, bronze(spark, *events), time_ordered=True)
    timestamps_by_file = [
        pq.ParquetFile(file).read()["timestamp"].to_pylist()
        for file in list_data_files(lake.by_event_day.silver)
    ]
    assert sum(map(len, timestamps_by_file)) == 60
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_by_file)


def test_rebuild_reports_row_counts_and_is_idempotent(spark, lake):
    report = rebuild(lake, bronze(spark, *MIXED_EVENTS))
    assert (
        report.rejected,
        report.silver,
        set(report.gold.values()),
        set(report.facts.values()),
    ) == (1, 3, {1}, {1})
    files_before = [list_data_files(table) for table in lake.warehouse.values()]
    assert set(rebuild(lake, bronze(spark, *MIXED_EVENTS)).facts.values()) == {0}
    assert [list_data_files(table) for table in lake.warehouse.values()] == files_before
    assert collect_rows(lake.rejected_events.read(), "timestamp", "reason") == [
        ("junk", "bad_timestamp")
    ]
    assert_rows_equal(facts(lake), MIXED_FACTS)


@pytest.mark.parametrize("cycle", [rebuild, apply_arrivals])
def test_rerun_recovers_from_failure_at_any_stage(spark, lake, cycle):
    for stage in (
        "silver",
        "gold/orders_delayed",
        "warehouse/skus",
        "orders_created_daily",
    ):
        with stopped_at(stage, after=lambda df: df.limit(1)):
            cycle(lake, bronze(spark, *MIXED_EVENTS))
    cycle(lake, bronze(spark, *MIXED_EVENTS))
    assert_rows_equal(facts(lake), MIXED_FACTS)


def test_rebuild_skips_metrics_with_missing_input_columns(spark, lake):
    report = rebuild(
        lake, bronze(spark, *MIXED_EVENTS).drop("old_delivery", "threshold")
    )
    assert report.facts == {ORDERS.name: 1}
    assert not lake.facts[DELAYS].holds()


def test_late_event_restates_only_its_event_date(spark, lake):
    duplicate = order(at(9), "A", 2)
    apply_arrivals(
        lake, bronze(spark, order(at(1), "A", 1), order(at(5), "A", 1), duplicate)
    )
    tables = (
        lake.by_event_day.silver,
        lake.by_event_day.gold[ORDERS],
        lake.facts[ORDERS],
    )
    files_before = [list_data_files(table, day(5)) for table in tables]
    metadata_before = collect_rows(lake.facts[ORDERS].read(), "id", "day", "created_at")

    arrivals = bronze(
        spark,
        duplicate,
        order(at(1), "A", 10),
        order(at(1), "B", None),
        order(at(20), "A", 1),
    )
    restated = restate_orders(lake, arrivals, through=day(9))

    assert_rows_equal(
        restated, [(day(1), "A", 1, 1, 2, 11), (day(1), "B", None, None, 1, 0)]
    )
    assert [list_data_files(table, day(5)) for table in tables] == files_before
    assert (
        collect_rows(lake.facts[ORDERS].read(), "id", "day", "created_at")[:3]
        == metadata_before
    )


def test_restatement_scans_input_once_for_events_and_once_for_rejects(spark, lake):
    apply_arrivals(lake, bronze(spark, order(at(1)), order("junk")))
    arrivals, rows_read = with_row_counter(
        bronze(spark, order(at(1)), order(at(2)), order("more junk"))
    )
    assert_rows_equal(
        restate_orders(lake, arrivals, through=day(1)), [(day(1), "A", 1, 1, 2, 2)]
    )
    assert rows_read.value == 2 * 3


def test_each_fact_table_loads_only_its_affected_gold_partitions(spark, lake):
    apply_arrivals(lake, bronze(spark, order(at(9))))
    with patch("waybill.plans.transform.load_gold", wraps=load_gold) as load_gold_spy:
        apply_arrivals(lake, bronze(spark, *MIXED_EVENTS))
    gold = load_gold_spy.call_args.args[1]
    partitions = {
        metric: {tuple(file.split("/")[-3:-1]) for file in df.inputFiles()}
        for metric, df in gold.items()
    }
    assert partitions == {
        metric: {(metric.name, f"date={day(n)}")}
        for metric, n in ((ORDERS, 1), (DELAYS, 1), (ALERTS, 2))
    }


def test_incremental_load_deduplicates_edge_cases_in_existing_and_new_partitions(
    spark, lake
):
    existing = [
        order(at(1), "A", None),
        order(at(1), None),
        order(BOUNDARY_TIMESTAMPS[1], None),
    ]
    invalid = order("junk", ingest_date=None)
    apply_arrivals(lake, bronze(spark, *existing, invalid))
    same_id = existing[0] | {"qty": 3}
    new_day = order(at(2), "", 4)
    arrivals = [
        *existing,
        same_id,
        same_id,
        new_day,
        new_day,
        invalid,
        invalid,
        order(None),
        order(at(3), event_id=None),
    ]

    report = apply_arrivals(lake, bronze(spark, *arrivals))

    assert (report.silver, report.rejected, report.read) == (2, 1, 5)
    assert collect_rows(facts(lake), "day", "name", "event_count", "total_qty") == [
        (day(1), "A", 2, 3),
        (day(2), "", 1, 4),
    ]
    assert_rows_equal(restate_orders(lake, bronze(spark), through=day(9)), [])


def test_incremental_load_handles_boundary_timestamps(spark, lake):
    for _ in range(2):
        apply_arrivals(lake, bronze(spark, *map(order, BOUNDARY_TIMESTAMPS)))
    assert collect_rows(
        lake.facts[ORDERS].read().selectExpr("year(day)", "total_orders")
    ) == [(0, 2), (10000, 2)]


def test_file_mode_builds_warehouse_and_preserves_extra_fields(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), extra_fields=["dock"])
    valid_events = [
        event | {"dock": 4} for event in MIXED_EVENTS if event["timestamp"] != "junk"
    ]
    for filename in ("first.jsonl", "copy.jsonl"):
        write_lines(tmp_path / "in" / filename, *valid_events)
        run_file_mode(lake, str(tmp_path / "in"))
        assert_rows_equal(facts(lake), MIXED_FACTS)
    assert lake.bronze.read().count() == 6
    assert collect_rows(lake.by_event_day.silver.read(), "dock") == [("4",)] * 3


def test_rejects_reserved_or_invalid_extra_field_names(spark, tmp_path):
    with pytest.raises(ValueError, match="SKU, a.b$"):
        Lake(spark, str(tmp_path), extra_fields=["dock", "SKU", "a.b"])


def test_ingest_date_partitions_are_processed_and_served_independently(spark, lake):
    duplicate = order(at(1), "A", 5)
    bronze_df = bronze(
        spark,
        duplicate,
        duplicate,
        duplicate | {"ingest_date": day(2)},
        order(None, ingest_date=day(3)),
    )
    for _ in range(2):
        transform_arrival_days(lake, bronze_df)
    expected = [
        (day(1), 2, 0, 1, 1, 1, 0, 0),
        (day(2), 1, 0, 0, 1, 1, 0, 0),
        (day(3), 1, 1, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(stage_counts(lake), expected)
    assert_rows_equal(day_kpis(lake, day(3)), [(day(3), 0, 0, None, 0, None, 0, None)])
    assert_rows_equal(
        day_charts(lake, day(2)), [("orders_time_series", "A", day(1), 1, 5, None)]
    )
    for report_df in (day_kpis(lake, day(2)), day_charts(lake, day(2))):
        assert {file.split("/")[-2] for file in report_df.inputFiles()} == {
            "ingest_date=2026-03-02"
        }


def test_overflowing_mean_is_quarantined_with_original_value(spark, lake):
    bronze_df = bronze(
        spark,
        *MIXED_EVENTS,
        make_delay_event(at(1), at(2), "9999-12-31T10:00:00Z", "C"),
    )
    assert [rebuild(lake, bronze_df).set_aside for _ in range(2)] == [1, 1]
    assert_rows_equal(
        lake.rejected_facts.read(), [("orders_delayed", day(1), "C", 1, 2_912_382.0)]
    )
    assert_rows_equal(facts(lake), MIXED_FACTS)


def test_incremental_load_reads_only_affected_partitions(spark, lake):
    apply_arrivals(lake, bronze(spark, *MIXED_EVENTS, order(at(5))))
    # Corrupt all other partitions so that any attempt to read them fails.
    for table in (
        lake.by_event_day.silver,
        *lake.by_event_day.gold.values(),
        *lake.facts.values(),
    ):
        for file in list_data_files(table) - list_data_files(table, day(5)):
            file.write_bytes(b"not Parquet")
    apply_arrivals(lake, bronze(spark, order(at(5), "New")))
    assert collect_rows(lake.facts[ORDERS].read([day(5)]), "id", "supplier_id") == [
        (2, 1),
        (3, 3),
    ]


def test_load_silver_populates_warehouse_without_bronze(spark, lake):
    write_silver(lake.by_event_day, bronze(spark, *MIXED_EVENTS))
    files_before = list_data_files(lake.by_event_day.silver)
    assert load_silver(lake).read == 3
    assert_rows_equal(facts(lake), MIXED_FACTS)
    assert list_data_files(lake.by_event_day.silver) == files_before


def test_ingest_date_reprocessed_without_valid_events_reads_as_empty(spark, lake):
    transform_arrival_days(lake, bronze(spark, order(at(1)), order(at(2))))
    transform_arrival_days(lake, bronze(spark, order(None)))
    assert_rows_equal(stage_counts(lake), [(day(1), 1, 1, 0, 0, 0, 0, 0)])


def test_reports_read_layer_set_in_session_config(spark, lake):
    lake.bronze.append(bronze(spark, order(at(1), order_id="transformed")))
    write_silver(lake.by_event_day, lake.bronze.read())
    lake.bronze.append(bronze(spark, order(at(1), order_id="only loaded")))
    silver_session = spark.newSession()
    silver_session.conf.set(LAYER_SETTING, "silver")
    for session, n_orders in ((spark, 2), (silver_session, 1)):
        assert QUERIES["order_lifecycle"](session, lake.root).count() == n_orders
        assert (
            QUERIES["orders_kpis"](session, lake.root).first().total_orders == n_orders
        )
