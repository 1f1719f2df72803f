import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, get_data_dir, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    load_test_rows,
    make_docs_with_conflicting_columns,
)
from waybill.llm import queries
from waybill.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from waybill.llm.repeated_spans import drop_repeated_spans, find_repeated_spans


def assert_suffix_array_and_lcp(text: bytes):
    text += b"\0"
    symbols = np.frombuffer(text, np.uint8).astype(np.int16)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    predecessors, plcp = compute_permuted_lcp(symbols, suffix_array)
    assert plcp.tolist() == [
        len(commonprefix([text[start:], text[prev_start:]]))
        for start, prev_start in enumerate(predecessors)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40), st.integers(1, 4))
def test_induced_sorting_matches_naive_sort(symbols, repeats):
    assert_suffix_array_and_lcp(bytes(symbols * repeats))


def test_induced_sorting_handles_large_buckets():
    assert_suffix_array_and_lcp(
        bytes(random.Random(1).choices(b"aab\xff", k=4000)) + b"b" * 50
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 128), (12, 1), (12, 3), (12, 10_000)]
)
def test_spans_match_brute_force_on_small_alphabet(spark, length, crowd):
    rng = random.Random(2)
    docs = [(n, "".join(rng.choices("aabé", k=rng.randint(0, 120)))) for n in range(80)]
    assert_rows_equal(
        find_repeated_spans(make_docs_df(spark, docs), length, crowd),
        brute_force.expected_repeated_spans(docs, length),
    )


@pytest.mark.parametrize("crowd", [0, 1, 8])
def test_handles_heavily_duplicated_documents_and_passages(spark, crowd):
    original = generate_text(1, 300)
    passage = generate_text(2, 100)
    texts = [original] * 40 + [replace_random_words(original, n, 3) for n in range(40)]
    texts += [
        f"{generate_text(100 + n, 30)} {passage[: 380 + n]} {generate_text(200 + n, 30)}"
        for n in range(40)
    ]
    docs = list(enumerate(texts))
    assert_rows_equal(
        find_repeated_spans(make_docs_df(spark, docs), crowd=crowd),
        brute_force.expected_repeated_spans(docs, 400),
    )


def test_handles_edge_case_rows_overlaps_and_document_boundaries(spark):
    passage = generate_text(20, 100)[:400]
    docs = [
        *make_edge_case_rows(),
        (20, passage),
        (21, passage[:200]),
        (22, passage[200:]),
        (23, passage[:399]),
    ]
    docs += [
        (24, "y" * 400),
        (25, "z" * 401),
        (26, generate_text(5, 200_000)[131_000:131_500]),
    ]
    assert_rows_equal(
        find_repeated_spans(make_docs_with_conflicting_columns(spark, docs)),
        brute_force.expected_repeated_spans(docs, 400),
    )


def test_span_removal_preserves_utf8_boundaries_and_input_columns(spark):
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first three.
    passage = generate_text(20, 100)
    docs = [
        *make_edge_case_rows(),
        (20, f"é{passage}\U0001f600 one"),
        (21, f"©{passage}\U0001f601 two"),
    ]
    expected_edge_cases = [
        (doc_id, "" if doc_id in (6, 2**63 - 1) else text)
        for doc_id, text in make_edge_case_rows()
    ]
    expected_df = make_docs_with_conflicting_columns(
        spark, [*expected_edge_cases, (20, "é one"), (21, "© two")]
    )
    assert collect_rows(
        drop_repeated_spans(make_docs_with_conflicting_columns(spark, docs))
    ) == collect_rows(expected_df)


def test_handles_empty_input(spark):
    assert drop_repeated_spans(make_docs_df(spark, [])).isEmpty()
    assert find_repeated_spans(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
            bool(spans),
        )
        for doc_id, size, spans, retained_bytes in brute_force.expected_repeated_spans(
            load_test_rows("documents"), 400
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, get_data_dir("sf0.01")), expected)


def test_query_flags_documents_with_repeated_spans_regardless_of_size(spark, tmp_path):
    passage = generate_text(20, 100)[:400]
    texts = [
        passage,
        f"{generate_text(21, 500)} {passage}",
        "z" * 401,
        passage[:399],
        generate_text(22, 2000),
        "",
        None,
    ]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    flags_df = queries.repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "has_repeats"
    )
    assert_rows_equal(
        flags_df, enumerate([True, True, True, False, False, False, False])
    )
