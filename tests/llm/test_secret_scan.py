import random
import re
from hashlib import sha256

import pytest

from tests.comparison import assert_rows_equal, get_data_dir, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    load_test_rows,
    make_docs_with_conflicting_columns,
)
from waybill.llm import queries
from waybill.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_candidates,
    redact_secrets,
    scan_secrets,
    search_index,
    build_trigram_index,
)
from waybill.llm.trigram_queries import All, Any, build_trigram_query

# All credentials in this file are fake test values.
SAMPLES = {
    "assign": "é Api_Key': 'not-a-real-one'",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "web_token": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Bearer " + "x" * 20,
    "url_password": "db://nobody:nothing@example.com",
}


def satisfies(text: str, query) -> bool:
    if query is None or isinstance(query, bytes):
        return query is None or query in text.encode().lower()
    return (all if isinstance(query, All) else any)(
        satisfies(text, part) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", All(frozenset({b"aki", b"kia"}))),
        ("ab[cd]", Any(frozenset({b"abc", b"abd"}))),
        ("(abc)+.*x", b"abc"),
        ("a{3}", b"aaa"),
        ("abc|d", None),
        ("(abc)*", None),
        ("ab[^c]", None),
        ("[0-9a-f]{24,}", None),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        *"aAbcé.",
        "abc",
        "[ab]",
        "[^a]",
        "(ab|ca)",
        "(?i:bA)",
        "(b|)",
        r"\w",
        "(?:(?!b)a)",
        r"(?:a\b)",
    ]
    quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{1,2}", "{4}", "{0}"]
    texts = ["".join(rng.choices("aaAbbcé ", k=20)) for _ in range(300)]
    for _ in range(600):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 5))
        )
        query, search = (
            build_trigram_query(pattern),
            re.compile(pattern, re.ASCII).search,
        )
        assert all(satisfies(text, query) for text in texts if search(text)), pattern


def test_each_rule_detects_its_sample_secret(spark):
    assert list(SAMPLES) == [rule.kind for rule in RULES]
    actual = collect_rows(
        scan_secrets(make_docs_df(spark, SAMPLES.values())), "doc_id", "spans.kind"
    )
    assert [kinds for _, kinds in actual] == [[kind] for kind in SAMPLES]


def test_assigned_value_can_match_multiple_rules(spark):
    result_df = scan_secrets(make_docs_df(spark, [f"secret = {SAMPLES['access']}"]))
    assert collect_rows(result_df) == [(0, [("assign", 9, 29), ("access", 9, 29)])]


def test_only_rules_without_trigrams_require_full_scan(spark):
    index = build_trigram_index(
        make_docs_df(spark, ["nothing here", "a TOKEN of thanks", "tok", "oken"])
    )
    actual = [
        candidate_flags
        for _, candidate_flags in collect_rows(
            find_candidates(index, BASE_RULES), "doc_id", "suspected"
        )
    ]
    assert actual == [
        [False, False, True],
        [True, False, True],
        [False, False, True],
        [False, False, True],
    ]


def test_persisted_index_supports_new_rules(spark, tmp_path):
    build_trigram_index(make_docs_df(spark, ["no", "漢字 ticket-12"])).write.parquet(
        str(tmp_path / "index")
    )
    result_df = search_index(
        spark.read.parquet(str(tmp_path / "index")), [Rule("ticket", r"ticket-\d+")]
    )
    assert collect_rows(result_df) == [(0, []), (1, [("ticket", 3, 12)])]


def test_spans_match_full_scan_on_fuzzed_strings_and_edge_case_rows(spark):
    rng = random.Random(2)
    parts = [
        "passWD",
        "ſecret",
        "to\u212aen",
        "token",
        "apikey",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
    ]
    parts += [*"=: '\"\n\U0001f600"]
    docs = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=rng.randint(0, 30))))
        for n in range(2000)
    ]
    result_df = scan_secrets(
        make_docs_with_conflicting_columns(spark, docs), BASE_RULES
    )
    assert_rows_equal(
        result_df,
        [(doc_id, brute_force.find_base_secrets(text)) for doc_id, text in docs],
    )


def test_redaction_masks_entire_secret_and_preserves_other_text(spark):
    key = f"{SAMPLES['private_key']}\n{'x' * 64}\n{'x' * 20}=="
    expected_by_input = {
        f"漢字 {key}\n-----END TEST PRIVATE KEY----- then": "漢字 # then",
        f"{key}\nwas cut off": "#\nwas cut off",
        repr(key): "'#'",
        f"token={SAMPLES['hex']}.tail, {SAMPLES['access']}": "token=#, #",
        SAMPLES["bearer"]: "Bearer #",
        SAMPLES["url_password"]: "db://nobody:#@example.com",
        f"{SAMPLES['private_key']} " * 20_000: "# " * 20_000,
    }
    input_rows, expected_rows = (
        [*make_edge_case_rows(), *((None, text) for text in texts)]
        for texts in (expected_by_input, expected_by_input.values())
    )
    redacted_df = redact_secrets(
        make_docs_with_conflicting_columns(spark, input_rows), mask="#"
    )
    assert collect_rows(redacted_df) == collect_rows(
        make_docs_with_conflicting_columns(spark, expected_rows)
    )


def test_redaction_preserves_columns_of_any_type(spark):
    extra_columns = [
        "id AS doc_id",
        "timestamp_seconds(id) AS at",
        "array(named_struct('n', id)) AS docs",
        "1.50 AS masked",
    ]
    input_df, expected_df = (
        spark.range(3).selectExpr(f"'token={value}' AS text", *extra_columns)
        for value in ("made-up", "#")
    )
    assert redact_secrets(input_df, mask="#").collect() == expected_df.collect()


def test_handles_empty_input_and_null_text(spark):
    assert redact_secrets(make_docs_df(spark, [])).isEmpty()
    assert scan_secrets(make_docs_df(spark, [])).isEmpty()
    assert collect_rows(scan_secrets(make_docs_df(spark, [None]))) == [(0, [])]


def test_query_starts_assignment_span_at_keyword(spark, tmp_path):
    texts = [
        f"\U0001f600 secret = {SAMPLES['access']}",
        "password = short",
        f"{SAMPLES['bearer']} token=made-up",
    ]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            0,
            1,
            1,
            0,
            sha256(b"assign:2:31,access:11:31").hexdigest(),
            "assign:2:31,access:11:31",
        ),
        (1, 0, 0, 0, sha256(b"").hexdigest(), ""),
        (2, 1, 0, 0, sha256(b"assign:28:41").hexdigest(), "bearer:7:27,assign:28:41"),
    ]
    assert_rows_equal(queries.secret_spans(spark, str(tmp_path)), expected)


def test_query_matches_full_scan(spark):
    expected = []
    for doc_id, text in load_test_rows("documents"):
        spans = brute_force.find_base_secrets(text, group=0)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_rows_equal(queries.secret_spans(spark, get_data_dir("sf0.01")), expected)
