"""Builders for small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import get_data_dir

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "score",
    "label",
    "n_words",
    "node",
    "line",
    "tokens",
    "cell",
    "kept",
    "first",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), n_edits),
        generate_text(-seed - 10**6, n_edits).split(),
    ):
        words[position] = word
    return " ".join(words)


def make_docs_df(spark, rows, **extra_columns):
    """Build a documents DataFrame from auto-numbered texts or ``(doc_id, text)`` tuples, plus ``extra_columns``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    )
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def make_docs_with_conflicting_columns(spark, rows):
    """Build a documents DataFrame with all ``CONFLICTING_COLUMNS``, each filled with its own name."""
    return make_docs_df(
        spark,
        rows,
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "x"),
        (5, generate_text(5, 200_000)),
        (6, generate_text(6, 90)),
        (6, generate_text(6, 90)),
        (7, generate_text(7, 90)),
        (7, generate_text(8, 90)),
        (None, generate_text(9, 90)),
        (None, None),
        (-(2**63), "Ünïcödé İ ſ 漢字 \U0001f600 \x00 \u00a0 \u2028 end"),
        (2**63 - 1, "ab " * 3000),
    ]


def load_test_rows(table_name: str, scale: str = "sf0.01") -> list[tuple]:
    """Load the first two columns of a test data table as tuples."""
    table = pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))
