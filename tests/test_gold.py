from tests.builders import alert, at, bronze, day, make_delay_event, order
from tests.comparison import assert_rows_equal
from waybill.functions.times import parse_instant
from waybill.operators import dashboard
from waybill.operators.gold import aggregate_metric, to_gold
from waybill.operators.silver import to_silver
from waybill.schemas import ALERTS, DELAYS, METRICS, ORDERS, TIME_FIELDS


def test_orders_are_counted_per_supplier_and_utc_day(spark):
    bronze_df = bronze(
        spark,
        order(at(1), "A", 50),
        order(at(1, "11:00:00"), "A", 70),
        order("2026-03-01T22:30:00-03:00", "A", None),
        order("junk", "A", 7),
        order(at(1), None, 3),
        order(at(1), "A", 9) | {"event_type": "ORDER_CREATED"},
    )
    expected = [
        ("A", day(1), 2, 120),
        ("A", day(2), 1, 0),
        ("A", None, 1, 7),
        (None, day(1), 1, 3),
    ]
    assert_rows_equal(aggregate_metric(to_silver(bronze_df), ORDERS), expected)
    assert_rows_equal(aggregate_metric(bronze_df, ORDERS), expected)


def test_delays_of_unknown_duration_are_counted_but_not_averaged(spark):
    bronze_df = bronze(
        spark,
        make_delay_event(
            at(1), at(4, "10:00:00.761102"), at(7, "10:00:00.761102"), "A"
        ),
        make_delay_event(at(2), at(6), at(8), "A"),
        make_delay_event(at(2), at(6), "soon", "A"),
        make_delay_event(at(2), None, at(8), "B"),
    )
    typed_df = bronze_df.withColumns(
        {name: parse_instant(name) for name in TIME_FIELDS}
    )
    for input_df in (bronze_df, typed_df):
        assert_rows_equal(
            aggregate_metric(input_df, DELAYS), [("A", 3, 2.5), ("B", 1, None)]
        )


def test_alerts_report_minimum_threshold(spark):
    bronze_df = bronze(
        spark,
        alert(at(1), "K", 5, qty=900),
        alert(at(2), "K", 3),
        alert(at(1), "", None),
    )
    assert_rows_equal(aggregate_metric(bronze_df, ALERTS), [("K", 2, 3), ("", 1, None)])


def test_gold_table_is_skipped_when_required_columns_are_missing(spark):
    bronze_df = bronze(spark)
    assert tuple(to_gold(bronze_df)) == METRICS
    assert tuple(to_gold(bronze_df.drop("new_delivery", "threshold"))) == (ORDERS,)
    assert tuple(to_gold(bronze_df.drop("supplier"))) == (ALERTS,)


def test_kpis_average_over_suppliers_rather_than_events_or_days(spark):
    bronze_df = bronze(
        spark,
        *(order(at(1), "A", 2), order(at(2), "A", 3), order(at(2), None, 4)),
        make_delay_event(at(1), at(1), at(11), "A"),
        *(make_delay_event(at(1), at(1), at(3), "B") for _ in range(9)),
        alert(at(1), "K", 12),
    )
    assert_rows_equal(
        dashboard.compute_kpis(to_gold(bronze_df)), [(3, 9, 1.5, 10, 6.0, 1, 12)]
    )


def test_kpi_totals_are_zero_for_empty_input(spark):
    assert_rows_equal(
        dashboard.compute_kpis(to_gold(bronze(spark))), [(0, 0, None, 0, None, 0, None)]
    )


def test_chart_data_is_sorted_in_display_order(spark):
    delays = [make_delay_event(at(1), None, None, supplier) for supplier in "ABB"]
    bronze_df = bronze(
        spark,
        order(at(2), "A"),
        order(at(1), "B"),
        order(at(1), "A"),
        *delays,
        alert(at(1), "K"),
    )
    assert [
        tuple(row[:3])
        for row in dashboard.build_chart_data(to_gold(bronze_df)).collect()
    ] == [
        ("alerts_by_sku", "K", None),
        ("delays_by_supplier", "B", None),
        ("delays_by_supplier", "A", None),
        ("orders_time_series", "A", day(1)),
        ("orders_time_series", "A", day(2)),
        ("orders_time_series", "B", day(1)),
    ]
