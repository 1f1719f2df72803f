import random
from hashlib import sha256
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_data_dir, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    load_test_rows,
    make_docs_with_conflicting_columns,
)
from waybill.llm import queries
from waybill.llm.decontamination import (
    detect_contamination,
    decontaminate,
    find_longest_matches,
)


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def summary(contamination_df):
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", item_ids, "contaminated"
    )


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_contamination_matches_brute_force_on_small_vocabulary(spark, block_bytes):
    rng = random.Random(1)

    def random_text(max_words):
        return "".join(
            rng.choice("aAbcÉé") + rng.choice(" ,_\n")
            for _ in range(rng.randint(0, max_words))
        )

    docs = [(n, random_text(60)) for n in range(150)]
    items = [(n, random_text(14)) for n in range(20)]
    contamination_df = detect_contamination(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, items),
        window=4,
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        summary(contamination_df),
        brute_force.expected_contamination(docs, items, window=4),
    )


def test_finds_longest_match_for_each_suffix_across_shards(spark):
    rng = random.Random(2)
    docs, items = (
        [rng.choices("abcd", k=rng.randint(0, 30)) for _ in range(count)]
        for count in (40, 6)
    )
    expected = []
    for item_id, item in enumerate(items):
        for item_start in range(len(item)):
            neg_length, doc_id, start = min(
                (-len(commonprefix([item[item_start:], doc[start:]])), doc_id, start)
                for doc_id, doc in enumerate(docs)
                for start in range(len(doc))
            )
            expected.append((str(item_id), item_start, -neg_length, doc_id, start))
    items = make_benchmark_df(spark, [*map(" ".join, items), "unseen", None])
    assert_rows_equal(
        find_longest_matches(
            make_docs_df(spark, [*map(" ".join, docs), None]), items, block_bytes=30
        ),
        expected,
    )


def test_reports_each_match_once_at_full_length(spark):
    item = generate_text(1, 40).split()
    docs = [
        f"{generate_text(2, 7)} {', '.join(item[5:30]).upper()} {generate_text(3, 9)}",
        " ".join(item[:12]),
        " ".join(item[12:24]),
    ]
    contamination_df = detect_contamination(
        make_docs_df(spark, docs), make_benchmark_df(spark, [(9, " ".join(item))])
    )
    assert collect_rows(contamination_df, "doc_id", "matches") == [
        (0, [(7, 25, "9", 5)]),
        (1, []),
        (2, []),
    ]


def test_drops_documents_at_five_percent_threshold(spark):
    item = generate_text(1, 13)
    docs = make_docs_df(
        spark, [f"{item} {generate_text(2, 247)}", f"{item} {generate_text(2, 248)}"]
    )
    items = make_benchmark_df(spark, [item])
    assert collect_rows(decontaminate(docs, items), "doc_id") == [(1,)]
    assert decontaminate(docs, items, percent=0).isEmpty()


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "ab " * 20),
        (None, generate_text(9, 20)),
        *[(10, generate_text(6, 30))] * 2,
    ]
    docs = make_docs_with_conflicting_columns(spark, make_edge_case_rows())
    expected = brute_force.expected_contamination(make_edge_case_rows(), items)
    assert_rows_equal(
        summary(detect_contamination(docs, make_benchmark_df(spark, items))), expected
    )
    clean_rows = [
        row for row, result in zip(make_edge_case_rows(), expected) if not result[-1]
    ]
    assert collect_rows(
        decontaminate(docs, make_benchmark_df(spark, items))
    ) == collect_rows(make_docs_with_conflicting_columns(spark, clean_rows))


def test_handles_empty_tables(spark):
    assert detect_contamination(
        make_docs_df(spark, []), make_benchmark_df(spark, ["a b"])
    ).isEmpty()
    assert_rows_equal(
        summary(
            detect_contamination(
                make_docs_df(spark, ["a b"]), make_benchmark_df(spark, [])
            )
        ),
        [(0, 2, 0, [], False)],
    )


def test_contamination_query_matches_brute_force(spark):
    reference_rows = brute_force.expected_contamination(
        load_test_rows("documents"), load_test_rows("benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    contamination_df = queries.benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert_rows_equal(contamination_df.drop("longest_match", "matches"), expected)
