"""Tests for the quality and toxicity classifiers. All spam and insults, plain or obfuscated, are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_data_dir, collect_rows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    make_docs_with_conflicting_columns,
)
from waybill.llm import deobfuscation, quality, queries
from waybill.llm.quality import drop_low_quality, fit_quality, score_quality
from waybill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    deobfuscate_text,
    score_toxicity,
)

OBFUSCATION_CASES = {
    "1d10t and m0r0n": "idiot and moron",
    "a l o s e r, S.T.U.P.I.D!!": "a loser, stupid!!",
    "w0rthl3$$ traaaaash": "worthless trash",
    "p-4-t-h-3-t-1-c cl0000wn": "pathetic clown",
    "d!sgust!ng sc\u200bum": "disgusting scum",
    "i. d. i. o. t, m - o - r - o - n": "idiot, moron",
    "s  t  u  p  i  d, id iot": "stupid, idiot",
    "path etic 1d 10t": "pathetic idiot",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def holdout_confusion_matrix(spark, scores_df, label_col):
    labels_df = queries.read_table(spark, get_data_dir("sf0.1"), "labels")
    counts_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy(label_col, "predicted")
        .count()
    )
    return dict.fromkeys(product((0, 1), repeat=2), 0) | {
        (actual, predicted): n for actual, predicted, n in counts_df.collect()
    }


@pytest.fixture(scope="module")
def toxicity(spark):
    return queries.build_toxicity_model(
        queries.read_table(spark, get_data_dir("sf0.01"), "documents"),
        get_data_dir("sf0.01"),
    )


def test_deobfuscation_decodes_obfuscated_text_and_preserves_plain_text(
    spark, toxicity
):
    plain_texts = [
        "it was 2026, and 3.14 is on the 5",
        "this is a $5 of that!",
        "漢字 \U0001f600\n\n...",
    ]
    deobfuscated_df = make_docs_df(spark, [*OBFUSCATION_CASES, *plain_texts]).select(
        "doc_id", deobfuscate_text(spark, toxicity.characters)
    )
    assert [text for _, text in collect_rows(deobfuscated_df)] == [
        *OBFUSCATION_CASES.values(),
        *plain_texts,
    ]


def test_toxicity_score_is_unaffected_by_obfuscation_and_text_length(spark, toxicity):
    padding = "the of and " * 50_000
    obfuscated_scores_df = score_toxicity(
        make_docs_df(spark, [padding + text for text in OBFUSCATION_CASES]), toxicity
    )
    assert_rows_equal(
        obfuscated_scores_df,
        collect_rows(
            score_toxicity(make_docs_df(spark, OBFUSCATION_CASES.values()), toxicity)
        ),
    )
    assert obfuscated_scores_df.filter("score < 0.5").isEmpty()


@pytest.mark.parametrize("span", ["1d10t", "th3.3e", "a n-d", "l!|11", "oo00f", "$t$$"])
def test_viterbi_finds_minimum_cost_path(toxicity, span):
    code_points = np.array([*map(ord, span + "\n")], np.int32)
    arc_outputs, costs, offsets = deobfuscation._build_lattice(
        code_points, np.array([0, len(code_points)])
    )
    min_costs = {}
    for arcs in product(*map(range, offsets, offsets[1:])):
        text = "".join(chr(arc_outputs[arc]) for arc in arcs if arc_outputs[arc] > 0)
        path_cost = costs[[*arcs]].sum()
        history = 1
        for char in text:
            symbol = ord(char) + 2 if char.isalpha() else 1
            path_cost += deobfuscation._neg_log_prob(
                toxicity.characters, np.array([history]), np.array([symbol])
            )[0]
            history = (history << 12 | symbol) % (1 << 48) if char.isalpha() else 1
        min_costs[text[:-1]] = min(path_cost, min_costs.get(text[:-1], np.inf))
    (decoded,) = deobfuscation.deobfuscate(
        pa.array([span]), toxicity.characters
    ).to_pylist()
    assert min_costs[decoded] == pytest.approx(min(min_costs.values()))


def test_toxicity_filter_preserves_edge_case_rows_and_columns(spark, toxicity):
    clean_rows = [(doc_id, text and text[:9]) for doc_id, text in make_edge_case_rows()]
    docs = make_docs_with_conflicting_columns(
        spark, [*clean_rows, (None, "stupid idiot"), (6, "stup1d idiot")]
    )
    assert collect_rows(drop_toxic(docs, toxicity)) == collect_rows(
        make_docs_with_conflicting_columns(spark, clean_rows)
    )


def test_toxicity_is_accurate_on_held_out_documents(spark):
    confusion = holdout_confusion_matrix(
        spark, queries.toxicity_scores(spark, get_data_dir("sf0.1")), "toxic"
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_quality_is_accurate_on_held_out_documents(spark):
    confusion = holdout_confusion_matrix(
        spark, queries.quality_scores(spark, get_data_dir("sf0.1")), "quality"
    )
    assert (
        confusion[1, 0] <= 0.01 * confusion[1, 1]
        and confusion[0, 1] <= 0.05 * confusion[0, 0]
    )


def test_knn_scores_match_brute_force_and_include_ties(spark):
    texts = [generate_text(n, 20 + 3 * n) for n in range(30)] + ["buy " * 40] * 8
    labels = [n % 2 for n in range(30)] + [1] * 2 + [0] * 6
    docs = make_docs_df(spark, texts)
    model = fit_quality(docs, make_labels_df(spark, list(enumerate(labels))))
    vectors = quality._l2_normalize(
        quality._compute_term_weights(pa.array(texts)) @ model.projection
    )
    expected = []
    for similarities in (vectors @ vectors.T)[:30]:
        nearest = np.argsort(-similarities)[:3]
        expected.append(
            np.average(np.array(labels)[nearest], weights=similarities[nearest])
        )
    scores = [
        score for _, score in collect_rows(score_quality(docs, model, neighbours=3))
    ]
    assert scores == pytest.approx(expected + [0.25] * 8)
    assert (
        len(
            fit_quality(
                docs, make_labels_df(spark, list(enumerate(labels))), max_examples=7
            ).labels
        )
        == 7
    )


def test_quality_filter_applies_threshold_and_preserves_columns(spark):
    examples = [generate_text(100 + n, 90) for n in range(10)] + [
        "BUY " * (40 + n) for n in range(10)
    ]
    model = fit_quality(
        make_docs_df(spark, examples),
        make_labels_df(spark, [(n, int(n < 10)) for n in range(20)]),
    )
    rows = [*make_edge_case_rows(), (6, "BUY " * 45)]
    scores = collect_rows(
        score_quality(make_docs_df(spark, [text for _, text in rows]), model)
    )
    expected = [row for row, (_, score) in zip(rows, scores) if score >= 0.7]
    assert (6, generate_text(6, 90)) in expected and rows[-1] not in expected
    filtered_df = drop_low_quality(
        make_docs_with_conflicting_columns(spark, rows), model
    )
    assert collect_rows(filtered_df) == collect_rows(
        make_docs_with_conflicting_columns(spark, expected)
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_handles_edge_case_rows_and_empty_tables(spark, fit, score):
    docs = make_docs_with_conflicting_columns(spark, make_edge_case_rows())
    labels_df = make_labels_df(
        spark, [(1, 1), (2, 0), (5, 0), (6, 1), (6, 0), (7, None), (None, 1), (99, 1)]
    )
    empty_model = fit(make_docs_df(spark, []), make_labels_df(spark, []))
    assert score(make_docs_df(spark, []), empty_model).isEmpty()
    for model in (fit(docs, labels_df), empty_model):
        scores = collect_rows(score(docs, model))
        assert [row[:1] for row in scores] == collect_rows(docs, "doc_id")
        assert (
            all(0 <= value <= 1 for _, value in scores)
            and dict(scores)[1] == dict(scores)[2]
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, label):
    data_dir = get_data_dir("sf0.001")
    scores_df = query(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").join(
        scores_df.select("doc_id", "held_out"), "doc_id"
    )
    labels_df.withColumn(
        label, F.expr(f"if(held_out, 1 - {label}, {label})")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), collect_rows(scores_df))
