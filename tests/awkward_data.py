"""Generate a small dataset from a few edge-case values, so that ties and boundary conditions are frequent.

All names and records are synthetic, and the malformed ones are intentional.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from tests.builders import RAW_BRONZE_SCHEMA, write_table
from waybill.schemas import (
    DELAYS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    METRICS,
    SKUS,
    SUPPLIERS,
    Schema,
)

CATALOG_SUPPLIERS = ["Orvatel Central Ltda", "Acme Ltd", "Café", "K1", "Zeta", "Idle"]
SUPPLIER_VALUES = [
    *CATALOG_SUPPLIERS[:5],
    "acme  ltd",
    "Acme Ltd ",
    "Café",
    "\U0001f4e6",
    "Ａ",
    "",
    None,
]
CATALOG_SKUS = ["HX-100", "K1", "K2", "K3", "Idle"]
SKU_VALUES = [*CATALOG_SKUS[:4], "HX-100", "k1", "K1 ", "", None]
EVENT_TYPE_VALUES = [
    *["order_created", "order_delayed", "inventory_low"] * 6,
    "ORDER_CREATED",
    "order_shipped",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2026-02-30T10:00:00Z",
    "2026-03-05T10:00:00",
    "2026-03-05 10:00:00Z",
    None,
]
MALFORMED_RECORDS = [
    "null",
    "[{}]",
    "{}{}",
    '{"qty":"3"}',
    '{"qty":1.0}',
    '{"a":1,}',
    "{'a':1}",
    '{"timestamp":5}',
    "{",
]
EXTRA_KEYS = [
    {},
    {},
    {},
    {"note": 1},
    {"note": "1"},
    {"price": 2},
    {"price": 2.5},
    {"SKU": [1]},
    {"a.b": {"qty": ""}},
]

# Dates around the built-in queries' split and cutoff dates, and across a daylight saving time transition.
DAYS = [
    date(2026, 3, 7),
    date(2026, 3, 8),
    date(2026, 3, 22),
    date(2026, 3, 26),
    date(2026, 4, 5),
    date(2026, 4, 19),
]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    ingest_dates = [*DAYS, date(2026, 3, 27)]
    bronze = [
        row | {"ingest_date": rng.choice(ingest_dates)}
        for row in generate_edge_case_events(rng, 900)
    ]
    write_table(
        data_dir / "bronze_events.parquet",
        RAW_BRONZE_SCHEMA,
        [*bronze, {"ingest_date": date(2026, 3, 9)}],
    )

    payloads = [
        text.encode() for text in _generate_json_records(rng, 400) + MALFORMED_RECORDS
    ] + [None, b"", b'{"sku":"\xe7"}']
    rng.shuffle(payloads)
    messages = [
        (rng.randrange(2), 2 * n, _random_timestamp(rng), payload)
        for n, payload in enumerate(payloads)
    ]
    write_table(data_dir / "topic_messages.parquet", MESSAGE_SCHEMA, messages)

    files = {
        "plain.jsonl": [*_generate_json_records(rng, 120), "", " \t"],
        "a b+c%20=.jsonl": _generate_json_records(rng, 40),
        "_broken.jsonl": _generate_json_records(rng, 40) + MALFORMED_RECORDS,
        "007": _generate_json_records(rng, 30, without=("threshold", "new_delivery")),
        "untimed.jsonl": _generate_json_records(
            rng, 5, without=("event_id", "timestamp")
        ),
        "bare.jsonl": ["{}"],
        "blank.jsonl": [""],
    }
    lines = [
        (name, n, _random_timestamp(rng), text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    write_table(data_dir / "landing_lines.parquet", LINE_SCHEMA, lines)
    _write_warehouse(data_dir, rng)
    _write_repairs(data_dir / "message_repairs.parquet", MESSAGE_SCHEMA, messages, rng)
    _write_repairs(data_dir / "line_repairs.parquet", LINE_SCHEMA, lines, rng)


def generate_edge_case_events(
    rng: random.Random, count: int, bad_times: bool = True
) -> list[dict]:
    """Generate shuffled events, with 10% of them duplicated."""

    def format_timestamp(timestamp: datetime, allow_invalid: bool = True) -> str | None:
        if allow_invalid and rng.random() < 0.08:
            return rng.choice(INVALID_TIMESTAMPS)
        return timestamp.astimezone(
            timezone(timedelta(minutes=rng.choice([0, 0, -180, 330])))
        ).isoformat()

    def random_delivery_time() -> str | None:
        return format_timestamp(
            datetime(2026, 3, 8, tzinfo=UTC)
            + timedelta(hours=rng.choice([0, 36, 47, 48, 500, 1032]))
        )

    def generate_event() -> dict:
        event_time = (
            datetime(1969, 12, 31, 23, tzinfo=UTC)
            if rng.random() < 0.01
            else _random_timestamp(rng)
        )
        return {
            "event_id": rng.choice(
                [None, "", *(f"e{rng.randrange(count)}" for _ in range(30))]
            ),
            "event_type": rng.choice(EVENT_TYPE_VALUES),
            "timestamp": format_timestamp(event_time, bad_times),
            "supplier": rng.choice(SUPPLIER_VALUES),
            "sku": rng.choice(SKU_VALUES),
            "qty": rng.choice([None, 0, -4, 1, 5, 5, 2**33]),
            "order_id": rng.choice(
                [None, "", *(f"o{rng.randrange(60)}" for _ in range(12))]
            ),
            "expected_delivery": random_delivery_time(),
            "old_delivery": random_delivery_time(),
            "new_delivery": random_delivery_time(),
            "threshold": rng.choice([None, 10, 10, 20]),
        }

    rows = [generate_event() for _ in range(count)]
    rows += rng.sample(rows, count // 10)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    midnight = datetime.combine(rng.choice(DAYS), datetime.min.time(), UTC)
    return midnight + timedelta(
        hours=rng.choice([0, 6, 12, 21, 24, 72]), microseconds=rng.choice([0, 0, 0, 1])
    )


def _generate_json_records(
    rng: random.Random, count: int, without: tuple[str, ...] = ()
) -> list[str]:
    return [
        json.dumps(
            {key: value for key, value in row.items() if key not in without}
            | rng.choice(EXTRA_KEYS)
        )
        for row in generate_edge_case_events(rng, count, bad_times=False)
    ]


def _write_repairs(
    path: Path, source_schema: Schema, rows: list[tuple], rng: random.Random
) -> None:
    """Write up to three repair attempts per record, valid or not, with many ties on ``repaired_at``."""
    schema = dict(list(source_schema.items())[:2]) | {
        "repair_id": "bigint",
        "repaired_at": "timestamp",
        "record_text": "string",
    }
    record_keys = [row[:2] for row in rows for _ in range(rng.randrange(4))]
    timestamps = [_random_timestamp(rng), _random_timestamp(rng)]
    texts = [*_generate_json_records(rng, 40), *MALFORMED_RECORDS[:3], None, ""]
    write_table(
        path,
        schema,
        [
            (*key, n, rng.choice(timestamps), rng.choice(texts))
            for n, key in enumerate(record_keys)
        ],
    )


def _write_warehouse(data_dir: Path, rng: random.Random) -> None:
    for catalog, names in ((SUPPLIERS, CATALOG_SUPPLIERS), (SKUS, CATALOG_SKUS)):
        write_table(
            data_dir / f"{catalog.table}.parquet",
            catalog.schema,
            list(enumerate(names, 1)),
        )
    days = [
        date(2026, 1, 5) + timedelta(n)
        for n in (0, 6, 7, 27, 28, 29, 34, 35, 41, 42, 49, 50, 60, 61, 62)
    ]
    for metric in METRICS:
        # Dimension id 7 is missing from both catalogs, and is the next surrogate key a naive load would assign.
        keys = [
            (day, dimension_id)
            for day in days
            for dimension_id in (1, 2, 3, 4, 7)
            if rng.random() < 0.7
        ]
        measures = (
            [Decimal("0"), Decimal("-1.5"), Decimal("2"), Decimal("2.3333")]
            if metric == DELAYS
            else [0, 10, 20]
        )
        rows = [
            (
                3 * n,
                day,
                dimension_id,
                rng.choice([0, 1, 1, 2, 30]),
                rng.choice(measures),
                _random_timestamp(rng),
            )
            for n, (day, dimension_id) in enumerate(keys, 1)
        ]
        write_table(data_dir / f"{metric.fact_table}.parquet", metric.fact_schema, rows)
