"""Test that each model beats a naive baseline on held-out data and does not leak data from after its cutoff."""

import math
import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.builders import alert, at, day, make_delay_event, events, make_df, order
from tests.comparison import assert_rows_equal, get_data_dir, collect_rows, run_sql
from waybill.models import backups, delay_length, delay_risk, demand, stockouts
from waybill.queries import predictions
from waybill.queries.sql import FOLDER, load_sql
from waybill.schemas import ORDERS, SKUS, SUPPLIERS

CUTOFF = datetime(2026, 3, 20, tzinfo=UTC)
CLEAN_EVENTS_SQL = f"({load_sql('clean_events', FOLDER / 'shared')})"


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_order_delay_model_meets_auc_threshold(spark, data_dir):
    result = predictions.predict_order_delay(spark, data_dir).toPandas()
    assert result.delay_probability.between(0, 1).all()
    assert roc_auc(result.delay_probability, result.was_delayed) >= 0.74


def test_low_stock_model_meets_auc_threshold(spark, data_dir):
    result = predictions.predict_low_stock(spark, data_dir).toPandas()
    assert result.alert_probability.between(0, 1).all()
    assert roc_auc(result.alert_probability, result.had_alert) >= 0.75


def test_delay_length_model_beats_median_baseline(spark, data_dir):
    result = predictions.predict_delay_length(spark, data_dir).toPandas()
    training_delays_sql = (
        f"{CLEAN_EVENTS_SQL} WHERE event_type = 'order_delayed' AND date < '2026-04-06'"
    )
    _, [(median,)] = run_sql(
        data_dir, f"SELECT median(delay_days) FROM {training_delays_sql}"
    )
    assert np.isfinite(result.predicted_days).all()
    assert (result.actual_days - result.predicted_days).abs().mean() <= 0.8 * (
        result.actual_days - median
    ).abs().mean()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    result = collect_rows(predictions.forecast_supplier_orders(spark, data_dir))
    _, lagged_counts = run_sql(
        data_dir,
        "SELECT (supplier_id, day + 7), total_orders FROM orders_created_daily",
    )
    last_week = Counter(dict(lagged_counts))
    error = sum(abs(actual - forecast) for _, _, forecast, actual in result)
    assert all(forecast >= 0 for _, _, forecast, _ in result)
    assert error <= 0.8 * sum(
        abs(actual - last_week[supplier, date]) for supplier, date, _, actual in result
    )


def test_supplier_clusters_converge_with_low_inertia(spark, data_dir):
    result = predictions.segment_suppliers(spark, data_dir).toPandas()
    features = result[["log_orders", "delays_per_order", "delay_days"]].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = result.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_backup_recommendations_meet_recall_threshold(spark, data_dir):
    _, pairs = run_sql(
        data_dir,
        f"""SELECT sku, supplier, min(date) < '2026-04-06' FROM {CLEAN_EVENTS_SQL}
            JOIN suppliers ON name = supplier JOIN skus ON sku_code = sku
            WHERE event_type = 'order_created' GROUP BY ALL""",
    )
    known_pairs = {
        (sku, supplier) for sku, supplier, before_cutoff in pairs if before_cutoff
    }
    skus, suppliers = map(set, zip(*known_pairs, strict=True))
    new_pairs = {
        (sku, supplier)
        for sku, supplier, _ in pairs
        if sku in skus and supplier in suppliers
    } - known_pairs
    recommended = set(
        collect_rows(
            predictions.recommend_backup_suppliers(spark, data_dir), "sku", "supplier"
        )
    )
    assert (
        all(sku in skus and supplier in suppliers for sku, supplier in recommended)
        and not recommended & known_pairs
    )
    assert len(recommended & new_pairs) >= 0.6 * len(new_pairs)


def test_backup_recommendations_match_brute_force_top_three(spark):
    rng = random.Random(3)
    supplier_pool = ["hub"] * 8 + [f"s{n}" for n in range(16)]
    order_counts = Counter(
        (rng.choice(supplier_pool), f"k{rng.randrange(30)}") for _ in range(150)
    )
    sku_counts = Counter(supplier for supplier, _ in order_counts)
    cooccurrences = Counter()
    suppliers_by_sku = {
        sku: [supplier for supplier, other_sku in order_counts if other_sku == sku]
        for _, sku in order_counts
    }
    for sku, names in suppliers_by_sku.items():
        primary = min(names, key=lambda name: (-order_counts[name, sku], name))
        cooccurrences.update(
            pair
            for name in names
            if name != primary
            for pair in ((name, primary), (primary, name))
        )

    def score_candidate(sku, candidate):
        return max(
            int(
                10000
                * cooccurrences[name, candidate]
                / math.sqrt(sku_counts[name] * sku_counts[candidate])
            )
            for name in suppliers_by_sku[sku]
        )

    orders = [
        order(at(1), supplier, sku=sku) for supplier, sku in order_counts.elements()
    ]
    ignored_orders = [order(at(25), "s1", sku=sku) for sku in suppliers_by_sku] + [
        order(at(1), "unlisted", sku="k1")
    ]
    suppliers_df = make_df(spark, SUPPLIERS.schema, list(enumerate(sku_counts)))
    skus_df = make_df(spark, SKUS.schema, list(enumerate(suppliers_by_sku)))
    actual = collect_rows(
        backups.recommend_backups(
            events(spark, *orders, *ignored_orders), suppliers_df, skus_df, CUTOFF
        )
    )
    for sku, names in suppliers_by_sku.items():
        top_scores = sorted(
            filter(
                None,
                (
                    score_candidate(sku, candidate)
                    for candidate in sku_counts
                    if candidate not in names
                ),
            ),
            reverse=True,
        )[:3]
        assert sorted(
            (rank, score_candidate(sku, candidate))
            for sku_code, candidate, rank in actual
            if sku_code == sku
        ) == [*enumerate(top_scores, 1)]


def test_post_cutoff_events_do_not_leak_into_predictions(spark):
    training_events = [
        *(
            order(at(1 + n), "AB"[n % 2], 10 + n, order_id=f"o{n}", sku=f"k{n % 4}")
            for n in range(12)
        ),
        *(
            make_delay_event(at(14), at(15), at(16 + n), "A", order_id=f"o{n}", qty=n)
            for n in (0, 2, 4)
        ),
        *(alert(at(n), "k0") for n in (3, 15)),
    ]
    holdout_orders = [
        order(at(20), name, None, order_id=f"new {name}")
        for name in ("A", "B", "unseen", None)
    ]
    holdout_delay = make_delay_event(at(21), at(22), None, "A", order_id="other")
    future_events = [
        holdout_delay | {"new_delivery": at(31), "order_id": "o1"},
        alert(at(20, "00:00:00"), "k1"),
    ]
    baseline_df = events(spark, *training_events, *holdout_orders, holdout_delay)
    with_future_df = events(spark, *training_events, *holdout_orders, *future_events)
    for predict, columns in [
        (delay_risk.predict_order_delay, ("order_id", "delay_probability")),
        (delay_length.predict_delay_length, ("event_id", "predicted_days")),
        (stockouts.predict_low_stock, ("sku", "alert_probability")),
    ]:
        expected = dict(collect_rows(predict(baseline_df, CUTOFF), *columns))
        assert expected and all(map(math.isfinite, expected.values()))
        assert dict(
            collect_rows(predict(with_future_df, CUTOFF), *columns)
        ) == pytest.approx(expected, rel=1e-6)


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_actuals(spark):
    counts = {day(n): 2 if day(n).weekday() >= 5 else 20 for n in range(2, 23)} | {
        day(27): 999
    }
    facts_df = make_df(
        spark,
        ORDERS.fact_schema,
        [(0, date, 1, count, 0, None) for date, count in counts.items()],
    )
    assert_rows_equal(
        demand.forecast_orders(facts_df, day(27), days=2),
        [(1, day(27), 20.0, 999), (1, day(28), 2.0, 0)],
    )
