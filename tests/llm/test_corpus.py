"""Tests that results join back to only their source row, regardless of join strategy."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import replace_random_words, make_docs_df, generate_text
from waybill.llm import corpus, line_templates
from waybill.llm.line_templates import drop_recurring_lines
from waybill.llm.near_duplicates import drop_near_duplicates


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(line_templates, "_BROADCAST_LEAVES", 0)


def test_row_keys_do_not_collide_for_many_texts_with_null_ids(spark):
    docs = spark.range(400_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert docs.select(F.count_distinct(corpus.row_key())).first()[0] == 400_000


def test_row_keys_distinguish_null_from_non_null_ids(spark):
    docs = make_docs_df(
        spark, [(doc_id, "the same text") for doc_id in (None, -1, 0, 0)]
    )
    assert docs.select(corpus.row_key()).distinct().count() == 3


def test_drops_near_duplicates_without_broadcasting_keys(spark, nothing_is_small):
    expected = [
        (1, generate_text(1, 200)),
        (3, generate_text(3, 200)),
        (None, generate_text(4, 200)),
        (None, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            make_docs_df(
                spark,
                [
                    *expected,
                    expected[1],
                    (2, replace_random_words(generate_text(1, 200), 1, 1)),
                ],
            )
        ),
        expected,
    )


def test_drops_recurring_lines_without_broadcasting_leaves(spark, nothing_is_small):
    bodies = [(None, generate_text(n, 12)) for n in range(6)]
    assert_rows_equal(
        drop_recurring_lines(
            make_docs_df(spark, [(None, f"Home\n{body}") for _, body in bodies])
        ),
        bodies,
    )
