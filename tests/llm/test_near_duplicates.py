import numpy as np
import pyarrow as pa
import pytest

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
from waybill.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from waybill.llm.shingles import sketch


def test_signature_match_rate_approximates_jaccard_similarity():
    texts = [generate_text(seed, size) for seed in range(300) for size in (34, 44)]
    signatures = np.frombuffer(
        b"".join(sketch(pa.array(texts), 5, 128).field("signature").to_pylist()),
        np.uint16,
    )
    short_sigs, long_sigs = signatures.reshape(300, 2, 32, 4).swapaxes(0, 1)
    assert (short_sigs == long_sigs).mean() == pytest.approx(0.75, abs=0.01)
    assert (short_sigs == long_sigs).all(axis=2).mean() == pytest.approx(
        0.75**4, abs=0.015
    )
    assert LSHForestConfig().miss_probability(0.75) < 1e-5


@pytest.mark.parametrize(
    "forest",
    [
        LSHForestConfig(),
        LSHForestConfig(region_size=3, neighbours=1, block_bytes=40_000),
    ],
)
def test_dense_clusters_near_threshold_match_brute_force(spark, forest):
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 40)
    texts = [replace_random_words(original, n, 1 + n % 7) for n in range(250)] + [
        replace_random_words(original, 0, 1)
    ] * 50
    texts += [
        f"{boilerplate} {generate_text(1000 + n, 4 + n % 20)}" for n in range(100)
    ]
    docs = list(enumerate(reversed(texts)))
    expected = brute_force.expected_components(docs)
    assert 50 < sum(row[-1] for row in expected) < 300
    assert_rows_equal(
        find_near_duplicates(make_docs_df(spark, docs), forest=forest), expected
    )


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    texts = [
        generate_text(1, 34),
        generate_text(1, 44),
        generate_text(2, 33),
        generate_text(2, 44),
        *(generate_text(3, size) for size in (100, 125, 155, 190)),
    ]
    texts += ["Two words", "two\tWORDS\n", "words two", "É", "é"]
    actual = collect_rows(
        find_near_duplicates(make_docs_df(spark, texts)), "doc_id", "component_id"
    )
    assert [component for _, component in actual] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
        10,
        11,
        12,
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr("waybill.llm.corpus.BROADCAST_KEYS", broadcast_keys)
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(7, 91)),
        (30, generate_text(8, 91)),
    ]
    docs = make_docs_with_conflicting_columns(spark, rows)
    assert_rows_equal(find_near_duplicates(docs), brute_force.expected_components(rows))
    assert collect_rows(drop_near_duplicates(docs)) == collect_rows(
        make_docs_with_conflicting_columns(spark, list(set(make_edge_case_rows())))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    result_df = queries.near_duplicate_groups(spark, get_data_dir("sf0.01"))
    assert_rows_equal(
        result_df, brute_force.expected_components(load_test_rows("documents"))
    )
