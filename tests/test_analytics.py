"""Tests for boundary conditions and large-input code paths not covered by the SQL comparison tests."""

from bisect import bisect_left, bisect_right

import pytest

from tests.builders import (
    alert,
    at,
    day,
    make_delay_event,
    events,
    make_df,
    make_datetime,
    order,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from waybill.analytics import estimates, inventory, risk, trends
from waybill.analytics.reschedules import reschedule_chains
from waybill.queries import QUERIES
from waybill.queries.sql import load_sql
from waybill.schemas import ORDERS
from waybill.sources.dataset import read_events


def test_recent_alert_window_is_72_hours_inclusive(spark):
    timestamps = [at(1, "09:59:59.999999"), at(1), at(4), at(4, "10:00:00.000001")]
    events_df = events(
        spark,
        alert(at(1)),
        alert(at(1)),
        *(
            make_delay_event(timestamp, at(5), at(6), sku="K")
            for timestamp in timestamps
        ),
    )
    actual = collect_rows(
        inventory.critical_delays(events_df),
        "timestamp",
        "recent_alerts",
        "last_alert_at",
    )
    assert actual == [
        (make_datetime(1), 2, make_datetime(1)),
        (make_datetime(4), 2, make_datetime(1)),
    ]


def test_z_score_of_exactly_three_is_not_a_spike(spark):
    history = [
        (supplier_id, day(day_number), 2)
        for supplier_id in (1, 2)
        for day_number in range(1, 29, 2)
    ]
    counts = [*history, (1, day(29), 4), (2, day(29), 5), (3, day(29), 50)]
    facts_df = make_df(
        spark,
        ORDERS.fact_schema,
        [
            (0, order_date, supplier_id, n, 0, None)
            for supplier_id, order_date, n in counts
        ],
    )
    assert_rows_equal(
        trends.detect_volume_spikes(facts_df), [(2, day(29), 5, 1.0, 1.0, 4.0)]
    )


def test_abc_class_boundaries(spark):
    events_df = events(
        spark,
        *(
            order(at(1), qty=qty, sku=sku)
            for sku, qty in {"a": 80, "b": 15, "c": 5}.items()
        ),
    )
    assert collect_rows(
        inventory.compute_abc_classes(events_df), "sku", "abc_class"
    ) == [("a", "A"), ("b", "B"), ("c", "C")]


@pytest.mark.parametrize(
    "name",
    [
        "alert_reorder_response",
        "arrival_lag_profile",
        "critical_delays",
        "similar_suppliers",
        "threshold_history",
    ],
)
def test_hot_key_splitting_matches_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr("waybill.operators.ordered.HOT_KEY_ROWS", 3)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, load_sql(name))


def test_join_based_chain_traversal_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("waybill.operators.ordered.HOT_KEY_ROWS", 3)
    chains_df = reschedule_chains(read_events(spark, awkward_dir), fold_limit=2)
    assert_matches_sql(chains_df, awkward_dir, load_sql("reschedule_chains"))


@pytest.mark.parametrize("fold_limit", [0, 100])
def test_long_reschedule_chain_stops_at_first_gap(spark, fold_limit):
    delays = [
        make_delay_event(at(1, f"11:{n:02}:00"), at(n), at(n + 1), order_id="o")
        for n in range(2, 30)
        if n != 21
    ]
    simultaneous_delay = make_delay_event(at(1), at(2), at(30), order_id="o")
    events_df = events(
        spark,
        order(at(1), order_id="o", expected_delivery=at(2)),
        simultaneous_delay,
        *delays,
    )
    assert_rows_equal(
        reschedule_chains(events_df, fold_limit), [("o", 19, make_datetime(21), 9)]
    )


@pytest.fixture(scope="module")
def many_alerts(spark):
    """Return 200,000 alerts over four days, with 50,000 SKUs per day and 50% overlap between consecutive days."""
    return spark.range(200_000).selectExpr(
        "'e' AS event_id",
        "'inventory_low' AS event_type",
        "concat('2026-03-0', 2 + id div 50000, 'T10:00:00Z') AS timestamp",
        "string(id % 50000 + 25000 * (id div 50000)) AS sku",
        "'' AS supplier",
        "string(NULL) AS order_id",
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(many_alerts):
    actual = collect_rows(
        estimates.estimate_weekly_distinct_counts(many_alerts),
        "week",
        "orders",
        "suppliers",
        "skus",
    )
    assert actual == [
        (week, 0, 1, pytest.approx(125_000, rel=0.03)) for week in (day(2), None)
    ]
    with_duplicates_df = estimates.estimate_weekly_distinct_counts(
        many_alerts.union(many_alerts).repartition(3)
    )
    assert (
        collect_rows(with_duplicates_df, "week", "orders", "suppliers", "skus")
        == actual
    )


def test_rolling_estimates_count_repeated_sku_once(many_alerts):
    actual = collect_rows(
        estimates.estimate_rolling_alerted_skus(many_alerts, day(1), day(11))
    )
    expected = {1: (0, 0, 0), 3: (50_000, 75_000, 75_000), 11: (0, 50_000, 125_000)}
    assert {n: actual[n - 1][1:] for n in expected} == {
        n: pytest.approx(v, rel=0.03) for n, v in expected.items()
    }


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    hours = sorted(n * n % 10_007 - 500 for n in range(60_000))
    delays_df = spark.range(60_000).selectExpr(
        "'order_delayed' AS event_type",
        "'A' AS supplier",
        "timestamp_seconds(0) AS old_delivery",
        "timestamp_seconds(3600 * (id * id % 10007 - 500)) AS new_delivery",
    )
    actual = collect_rows(estimates.estimate_delay_quantiles(delays_df))
    assert [row[:2] for row in actual] == [("A", 60_000), (None, 60_000)]
    for row in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            lower_rank = bisect_left(hours, value) / len(hours)
            upper_rank = bisect_right(hours, value) / len(hours)
            assert (
                lower_rank < upper_rank
                and lower_rank <= quantile + 0.01
                and upper_rank >= quantile - 0.01
            )


def test_risk_score_depends_on_rates_not_volume(spark):
    def make_history(supplier, n_orders, n_incidents):
        return [
            *(order(at(10), supplier) for _ in range(n_orders)),
            *(
                make_delay_event(at(20), at(21), at(28), supplier)
                for _ in range(n_incidents)
            ),
            *(alert(at(20), None, supplier=supplier) for _ in range(n_incidents)),
        ]

    large_supplier_events = [
        make_delay_event(at(n), at(21), at(22), "large") for n in range(7, 21)
    ] + make_history("large", 200, 0)
    future_alerts = [
        alert("2036-03-20T10:00:00Z", None, supplier="unlucky") for _ in range(9)
    ]
    events_df = events(
        spark,
        *make_history("troubled", 6, 6),
        *make_history("unlucky", 1, 1),
        *large_supplier_events,
        *future_alerts,
    )
    grades_df = risk.assign_risk_grades(risk.compute_risk_signals(events_df, day(20)))
    assert collect_rows(grades_df, "name", "risk_score", "risk_grade", "reasons") == [
        ("large", 0, "low", ""),
        (
            "troubled",
            100,
            "critical",
            ",".join(rule.name for rule in risk.DEFAULT_RULES),
        ),
        ("unlucky", 0, "low", ""),
    ]


def test_every_named_supplier_and_sku_is_graded_once(spark, awkward_dir):
    grades = collect_rows(
        QUERIES["supply_risk_rules"](spark, awkward_dir), "kind", "name", "risk_grade"
    )
    assert len({row[:2] for row in grades}) == len(grades) == 16
    assert {row[2] for row in grades} <= set(risk.GRADE_THRESHOLDS)
