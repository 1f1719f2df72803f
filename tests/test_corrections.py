"""Tests for correcting an existing lake by repairing records and merging duplicate suppliers."""

import json
from decimal import Decimal

from tests.builders import (
    REPAIR_SCHEMA,
    at,
    bronze,
    day,
    make_delay_event,
    make_df,
    make_datetime,
    order,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.faults import list_data_files, stopped_at
from waybill.plans.spellings import merge_duplicate_suppliers, read_merged_facts
from waybill.plans.transform import apply_arrivals, load_silver
from waybill.schemas import LINE_SCHEMA, ORDERS, SUPPLIERS
from waybill.sources.table import Table

# Synthetic test record that is not valid JSON.
MALFORMED_RECORD = "broken on purpose"


def make_lines_df(spark, *lines):
    return make_df(
        spark,
        LINE_SCHEMA,
        [
            ("f", line_no, make_datetime(3), line)
            for line_no, line in enumerate(lines, 1)
        ],
    )


def make_repairs_df(spark, *attempts):
    rows = [
        ("f", line_no, n, make_datetime(9), record and json.dumps(record))
        for n, (line_no, record) in enumerate(attempts)
    ]
    return make_df(spark, REPAIR_SCHEMA, rows)


def test_supplier_merge_is_idempotent_across_failures_and_persists_after_reload(
    spark, lake
):
    orders = [
        order(at(1), "acme ", 1),
        order(at(1), "Acme", 2),
        order(at(2), "ACME", 4),
        order(at(3), "Acme", 8),
    ]
    delays = [
        make_delay_event(at(1), at(1), at(delivery_day), name)
        for delivery_day, name in ((2, "Acme"), (2, "Acme"), (4, "ACME"))
    ]
    apply_arrivals(lake, bronze(spark, *orders, *delays))
    canonical_rows = collect_rows(
        lake.facts[ORDERS].read().filter("supplier_id = 2"), "id", "created_at"
    )
    unaffected_files = list_data_files(lake.facts[ORDERS], day(3))

    for table in ("orders_created_daily", "warehouse/suppliers"):
        with stopped_at(table, after=lambda df: df.filter("id = 4")):
            merge_duplicate_suppliers(lake)
    merge_duplicate_suppliers(lake)

    assert_rows_equal(lake.catalogs[SUPPLIERS].read(), [(2, "Acme")])
    assert collect_rows(lake.retired_spellings.read(), "spelling", "supplier") == [
        ("ACME", "Acme"),
        ("acme ", "Acme"),
    ]
    assert set(canonical_rows) < set(
        collect_rows(lake.facts[ORDERS].read(), "id", "created_at")
    )
    assert list_data_files(lake.facts[ORDERS], day(3)) == unaffected_files
    assert set(load_silver(lake).facts.values()) == {0}
    assert collect_rows(read_merged_facts(lake).drop("supplier")) == [
        ("orders_created", day(1), 2, 2, 3, None),
        ("orders_created", day(2), 1, 1, 4, None),
        ("orders_created", day(3), 1, 1, 8, None),
        ("orders_delayed", day(1), 2, 3, None, Decimal("1.6667")),
    ]
