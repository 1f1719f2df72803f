import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, get_data_dir
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    load_test_rows,
    make_docs_with_conflicting_columns,
)
from waybill.llm import queries
from waybill.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_token_counts(tokenizer_file, docs):
    encode = Tokenizer.from_file(str(tokenizer_file)).encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("n_common", [0, 30, 100_000])
def test_counts_match_reference_tokenizer_on_fuzzed_strings(
    spark, tokenizer_file, n_common
):
    rng = random.Random(1)
    parts = [*"  \n\t\r'''stmdS1٣½!é漢\U0001f600\u00a0\u0085\x1c\u0301\u0558"]
    parts += ["re", "ll", "ve", "<|endoftext|>", "<|", "the"]
    docs = [(n, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for n in range(4000)]
    assert_rows_equal(
        token_counts(make_docs_df(spark, docs), tokenizer_file, n_common),
        reference_token_counts(tokenizer_file, docs),
    )


def test_handles_edge_case_rows(spark, tokenizer_file):
    counts_df = token_counts(
        make_docs_with_conflicting_columns(spark, make_edge_case_rows()), tokenizer_file
    )
    assert_rows_equal(
        counts_df, reference_token_counts(tokenizer_file, make_edge_case_rows())
    )


def test_handles_empty_input(spark, tokenizer_file):
    assert token_counts(make_docs_df(spark, []), tokenizer_file).isEmpty()


def test_rejects_tokenizer_that_modifies_text(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts(
            make_docs_df(spark, ["text"]), tokenizer_file.with_name("word_bpe_49k.json")
        )


def test_query_matches_reference_tokenizer(spark, tokenizer_file):
    expected = [
        (*row, row[-1] > 512)
        for row in reference_token_counts(tokenizer_file, load_test_rows("documents"))
    ]
    assert_rows_equal(queries.document_tokens(spark, get_data_dir("sf0.01")), expected)
