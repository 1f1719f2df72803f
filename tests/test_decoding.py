import json
import random

import pytest
from pyspark.errors import PySparkException

from tests.builders import at, make_df, make_datetime
from tests.comparison import collect_rows
from waybill.operators.decoding import decode_records, require_valid

# Synthetic test payloads, most of them intentionally invalid.
PAYLOADS_BY_REJECT_REASON = {
    None: [
        b"{}",
        b' \t{"qty": -0}\r\n',
        b'{"qty":-9223372036854775808,"threshold":null,"timestamp":null}',
        b'{"qty":"x","qty":2}',
        b'{"meta":{"qty":"x","qty":"y"},"QTY":1.5,"old_delivery":"soon"}',
    ],
    "malformed": [
        None,
        b"",
        b"null",
        b"7",
        b"[{}]",
        b"{}{}",
        b"{},{}",
        b"{} x",
        b"{}]}",
        b'{},{"event_id":"0"}]}',
        b'{},{}],"x":[{}',
        b"{'sku':1}",
        b'{"sku":1,}',
        b'{"x":NaN}',
        b'{"x":01}',
        b'{"sku":"a\tb"}',
        b'{"sku":"\\q}',
        b'{"sku":"\xe7"}',
        b'{"sku":"\xed\xa0\x80"}',
        b"\xef\xbb\xbf{}",
        b'{"qty":"x"',
    ],
    "bad_type": [
        b'{"qty":"21"}',
        b'{"qty":""}',
        b'{"qty":1.0}',
        b'{"qty":1e2}',
        b'{"qty":9223372036854775808}',
        b'{"threshold":true}',
        b'{"threshold":[1]}',
        b'{"qty":{"a":1,"a":2}}',
        b'{"qty":2,"qty":"x","timestamp":"junk"}',
    ],
    "bad_timestamp": [
        b'{"timestamp":""}',
        b'{"timestamp":1777669687}',
        b'{"timestamp":"2026-03-01T10:00:00"}',
    ],
}


def decode(spark, payloads, extra_fields=()):
    return decode_records(
        make_df(spark, {"raw": "binary"}, [(payload,) for payload in payloads]),
        extra_fields,
    )


def test_assigns_expected_reject_reasons(spark):
    expected = {
        payload: reason
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    }
    assert dict(collect_rows(decode(spark, expected), "raw", "reason")) == expected


def test_casts_fields_without_altering_values(spark):
    payload = (
        '{"event_id": 17, "event_type": true, "supplier": " A\\u00e9 ", "\\u0073ku": "first", "sku": "last",'
        f' "order_id": {{"a": [1]}}, "qty": 8589934592, "timestamp": "{at(2)}", "dock": 4, "other": 1}}'
    )
    columns = (
        "event_id",
        "event_type",
        "supplier",
        "sku",
        "order_id",
        "qty",
        "threshold",
        "timestamp",
        "dock",
    )
    assert collect_rows(decode(spark, [payload.encode()], ["dock"]), *columns) == [
        ("17", "true", " Aé ", "last", '{"a":[1]}', 2**33, None, make_datetime(2), "4")
    ]


def test_reject_reasons_match_stdlib_json_on_fuzzed_payloads(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_expected_reason(payload):
        try:
            record = json.loads(payload.decode(), parse_constant=reject_constant)
        except ValueError:
            return "malformed"
        if not isinstance(record, dict):
            return "malformed"
        numbers = (record.get("qty"), record.get("threshold"))
        return (
            None
            if all(value is None or type(value) is int for value in numbers)
            else "bad_type"
        )

    # Fuzz a synthetic message by applying one or two random mutations per payload.
    rng = random.Random(1)
    payloads = set()
    for _ in range(4000):
        payload = bytearray(
            '{"sku":"é\\"","qty":12,"x":[1,{"y":null}],"threshold":-3}'.encode()
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.randint(0, 2)] = bytes(
                rng.choices(b'{}[]",:\\ 0.e-', k=rng.randint(0, 2))
            )
        payloads.add(bytes(payload))
    assert dict(collect_rows(decode(spark, payloads), "raw", "reason")) == {
        payload: get_expected_reason(payload) for payload in payloads
    }


def test_strict_decoding_fails_on_first_invalid_record(spark):
    assert collect_rows(require_valid(decode(spark, [b'{"qty":1}'])), "qty") == [(1,)]
    with pytest.raises(PySparkException, match="bad_type record"):
        require_valid(decode(spark, [b'{"qty":1}', b'{"qty":"x"}'])).collect()


def test_strict_parsing_fails_on_timestamp_without_utc_offset(spark):
    raw_df = make_df(
        spark, {"raw": "string"}, [("{}",), ('{"timestamp": "2026-03-01T10:00:00"}',)]
    )
    with pytest.raises(PySparkException, match="with an offset: 2026-03-01T10:00:00"):
        decode_records(raw_df, strict=True).collect()


def test_preserves_raw_json_for_non_string_values_in_string_fields(spark):
    literals = [
        "1.50",
        "1.5",
        "1e2",
        "-0",
        "12345678901234567890.5",
        "1e400",
        '[1.10,{"\\u00e9":"a, }\\""}]',
    ]
    payloads = [
        f'{{ "sku": 0, "qty" : {n}, "supplier": "\\u00e9", "sku" : {literal} }}'
        for n, literal in enumerate(literals)
    ]
    decoded = collect_rows(
        decode(spark, map(str.encode, payloads)), "qty", "sku", "supplier", "reason"
    )
    assert decoded == [(n, literal, "é", None) for n, literal in enumerate(literals)]


def test_validates_deeply_nested_values_and_long_numbers(spark):
    nested_array = "[" * 1200 + "]" * 1200
    long_number = "9" * 1200
    expected = {
        f'{{"{key}": {value}, "threshold": 4}}'.encode(): (
            value if key == "sku" else None,
            reason,
        )
        for value in (nested_array, long_number)
        for key, reason in (
            ("note", None),
            ("event_id", None),
            ("sku", None),
            ("qty", "bad_type"),
        )
    }
    assert {
        raw: tuple(rest)
        for raw, *rest in collect_rows(decode(spark, expected), "raw", "sku", "reason")
    } == expected
