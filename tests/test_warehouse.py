from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.builders import day, make_df, make_datetime
from tests.comparison import assert_rows_equal, collect_rows
from waybill.operators.audit import count_constraint_violations
from waybill.operators.serving import (
    VIEWS,
    create_view,
    most_delayed_suppliers,
    read_facts,
)
from waybill.operators.star import prepare_fact_load
from waybill.plans.warehouse import import_warehouse, load_gold, read_merge_outcome
from waybill.schemas import ALERTS, DELAYS, ORDERS, SUPPLIERS, WAREHOUSE_SCHEMAS

LOAD_TIME = datetime(2026, 3, 20, 10, tzinfo=UTC)


def make_gold_orders(spark, *rows):
    return {ORDERS: make_df(spark, ORDERS.gold_schema, list(rows))}


def warehouse(spark, **rows_by_table):
    return {
        name: make_df(spark, schema, rows_by_table.get(name, []))
        for name, schema in WAREHOUSE_SCHEMAS.items()
    }


def test_dimension_surrogate_keys_are_stable_across_loads(spark, lake):
    load_gold(
        lake,
        make_gold_orders(
            spark, ("C", day(1), 1, 1), ("B", day(1), 1, 1), (None, day(1), 1, 1)
        ),
    )
    load_gold(
        lake,
        make_gold_orders(
            spark, ("B", day(2), 1, 1), ("A", day(2), 1, 1), ("undated", None, 1, 1)
        ),
    )
    assert_rows_equal(lake.catalogs[SUPPLIERS].read(), [(1, "B"), (2, "C"), (3, "A")])


def test_upsert_replaces_measures_and_does_not_reuse_orphaned_foreign_keys(spark, lake):
    created_at = make_datetime(3)
    existing = [
        (5, day(1), 1, 1, 10, created_at),
        (6, day(1), 2, 2, 20, created_at),
        (9, day(1), 3, 3, 30, created_at),
    ]
    tables = warehouse(
        spark, suppliers=[(1, "A"), (2, "B")], orders_created_daily=existing
    )
    for _ in range(2):
        import_warehouse(lake, tables)

    merge = load_gold(
        lake,
        make_gold_orders(spark, ("A", day(1), 9, 2**40), ("C", day(1), 4, None)),
        LOAD_TIME,
    )[ORDERS]

    columns = (
        "supplier",
        "supplier_id",
        "id",
        "total_orders",
        "total_qty",
        "created_at",
        "action",
    )
    assert collect_rows(read_merge_outcome(lake, merge), *columns) == [
        ("A", 1, 5, 9, 2**40, created_at, "replaced"),
        ("B", 2, 6, 2, 20, created_at, "kept"),
        ("C", 4, 10, 4, 0, make_datetime(20), "inserted"),
    ]
    assert existing[2] in collect_rows(lake.facts[ORDERS].read())


def test_load_fails_on_duplicate_keys(spark, lake):
    with pytest.raises(Exception, match="two rows for one day and name"):
        load_gold(
            lake, make_gold_orders(spark, ("A", day(1), 1, 1), ("A", day(1), 2, 2))
        )
    assert not lake.facts[ORDERS].holds()


def test_missing_dates_default_to_snapshot_date_and_missing_measures_to_zero(spark):
    gold = make_df(
        spark,
        {"sku": "string", "date": "string"},
        [("K", "2026-03-04"), ("K", None), (None, None)],
    )
    assert_rows_equal(
        prepare_fact_load(gold, ALERTS, day(9)),
        [(day(4), "K", 0, 0, None), (day(9), "K", 0, 0, None)],
    )
    assert_rows_equal(
        prepare_fact_load(gold.drop("date").distinct(), ALERTS, day(9)),
        [(day(9), "K", 0, 0, None)],
    )


def test_means_are_rounded_half_away_from_zero(spark):
    means = {"a": 1 / 32, "b": -1 / 160, "c": 7 / 3, "d": None, "e": 2.9e6}
    gold = make_df(
        spark, DELAYS.gold_schema, [(name, 1, mean) for name, mean in means.items()]
    )
    rounded = [
        str(mean)
        for _, mean in collect_rows(
            prepare_fact_load(gold, DELAYS), "supplier", "avg_delay_days"
        )
    ]
    assert rounded == ["0.0313", "-0.0063", "2.3333", "0.0000", "None"]
    assert collect_rows(
        prepare_fact_load(gold, DELAYS).dropna(subset="overflow"),
        "supplier",
        "overflow",
    ) == [("e", 2.9e6)]


def test_read_facts_filters_by_exact_name_and_inclusive_date_range_newest_first(spark):
    keys = [(day(1), 1), (day(3), 1), (day(2), 2), (day(2), 99)]
    facts = [
        (fact_id, *key, 1, 1, make_datetime(1)) for fact_id, key in enumerate(keys, 1)
    ]
    tables = warehouse(
        spark, suppliers=[(1, "A"), (2, "B")], orders_created_daily=facts
    )

    def read_ids(**filters):
        return [row.id for row in read_facts(tables, ORDERS, **filters).collect()]

    assert read_ids() == read_ids(name="") == [2, 3, 1]
    assert read_ids(name="A") == [2, 1]
    assert read_ids(name="a") == []
    assert read_ids(start=day(2), end=day(2)) == [3]


def test_delay_view_ranks_by_exact_unweighted_mean(spark):
    daily_delays = [
        (1, 1, "10"),
        (1, 9, "2"),
        (2, 1, "0.1"),
        (2, 1, "0.2"),
        (3, 2, "0.15"),
        (4, 3, "0.15"),
    ]
    facts = [
        (n, day(n), supplier_id, count, Decimal(mean), make_datetime(1))
        for n, (supplier_id, count, mean) in enumerate(daily_delays, 1)
    ]
    tables = warehouse(
        spark, suppliers=list(enumerate("ABCD", 1)), orders_delayed_daily=facts
    )
    for name in VIEWS:
        create_view(tables, name)
    ranking = [
        tuple(row)
        for row in spark.sql("SELECT * FROM v_delays_top_suppliers").collect()
    ]
    assert ranking == [
        ("A", 10, 6.0, 1),
        ("D", 3, 0.15, 2),
        ("B", 2, 0.15, 3),
        ("C", 2, 0.15, 3),
    ]
    assert [row.supplier for row in most_delayed_suppliers(tables, 3).collect()] == [
        "A",
        "D",
        "B",
    ]


def test_audit_counts_violations_per_constraint(spark):
    keys = [
        (1, day(1), 1),
        (1, day(1), 1),
        (None, day(1), 8),
        (None, None, 8),
        (2, day(1), None),
        (3, day(1), None),
    ]
    tables = warehouse(
        spark,
        suppliers=[(1, "A"), (1, "a"), (2, "A"), (3, "A"), (4, None), (5, None)],
        orders_created_daily=[(*key, 1, 1, make_datetime(1)) for key in keys],
    )
    audit = collect_rows(count_constraint_violations(tables))
    assert len(audit) == 18
    assert [row for row in audit if row[2:] != (0, 0)] == [
        ("orders_created_daily", "foreign_key", 6, 2),
        ("orders_created_daily", "not_null", 6, 4),
        ("orders_created_daily", "primary_key", 6, 1),
        ("orders_created_daily", "unique", 6, 1),
        ("suppliers", "not_null", 6, 2),
        ("suppliers", "primary_key", 6, 1),
        ("suppliers", "unique", 6, 2),
    ]


def test_load_does_not_reuse_imported_ids(spark, lake):
    load_gold(lake, make_gold_orders(spark, ("A", day(1), 1, 1)))
    import_warehouse(
        lake,
        warehouse(
            spark,
            suppliers=[(2, "B")],
            orders_created_daily=[(2, day(2), 2, 1, 1, None)],
        ),
    )
    load_gold(lake, make_gold_orders(spark, ("C", day(3), 1, 1)))
    assert collect_rows(lake.facts[ORDERS].read(), "id", "supplier_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
