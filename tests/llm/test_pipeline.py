"""Tests for the corpus pipeline that check each stage's output against its input."""

import pytest

import corpus_pipeline
from tests.comparison import get_data_dir, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    load_test_rows,
    make_docs_with_conflicting_columns,
)
from waybill.llm.queries import read_table
from waybill.sources.scratch import snapshot


def collect_stage_outputs(spark, docs, data_dir):
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = snapshot(stage(spark, docs, data_dir))
    return outputs


def ids(docs):
    return {doc_id for (doc_id,) in collect_rows(docs, "doc_id")}


@pytest.fixture(scope="module")
def outputs(spark):
    return collect_stage_outputs(
        spark,
        read_table(spark, get_data_dir("sf0.01"), "documents"),
        get_data_dir("sf0.01"),
    )


def test_all_stages_except_mixing_preserve_schema(outputs):
    assert all(
        docs.dtypes == outputs["input"].dtypes
        for name, docs in outputs.items()
        if name != "mixing"
    )


def test_toxicity_filter_drops_toxic_documents_and_keeps_clean_ones(spark, outputs):
    labels = read_table(spark, get_data_dir("sf0.01"), "labels")
    retained_ids = ids(outputs["toxicity"])
    toxic_ids = ids(labels.filter("toxic = 1"))
    clean_ids = ids(labels.filter("toxic = 0"))
    assert len(toxic_ids & retained_ids) <= 0.15 * len(toxic_ids) and len(
        clean_ids & retained_ids
    ) >= 0.99 * len(clean_ids)


def test_line_dedup_shortens_texts_and_keeps_every_row(outputs):
    chars_before, chars_after = (
        outputs[name].groupBy().sum("n_chars").first()[0]
        for name in ("toxicity", "line_dedup")
    )
    assert (
        ids(outputs["line_dedup"]) == ids(outputs["toxicity"])
        and 0.95 * chars_before < chars_after < chars_before
    )
    assert outputs["line_dedup"].filter("n_chars <> length(text)").isEmpty()


def test_line_dedup_removes_boilerplate_but_keeps_lines_shared_only_by_near_duplicates(
    spark,
):
    passage = generate_text(1, 60)
    footer = generate_text(2, 6)
    pages = [generate_text(10 + n, 30) for n in range(12)]
    near_duplicates = [
        f"{generate_text(3, 90)}\n{generate_text(4, 20)}\n{generate_text(30 + n, 3)}"
        for n in range(12)
    ]
    texts = [
        f"{page}\n{passage}" + f"\n{footer}" * (n < 4) for n, page in enumerate(pages)
    ]
    texts += [f"{text}\n{footer}" for text in near_duplicates]
    docs = make_docs_df(spark, [(None, text) for text in texts])
    cleaned_df = corpus_pipeline.remove_template_lines(
        spark, docs, get_data_dir("sf0.001")
    )
    assert sorted(text for (text,) in collect_rows(cleaned_df, "text")) == sorted(
        [*pages, *near_duplicates]
    )


def test_near_dedup_keeps_one_document_per_component(outputs):
    components = brute_force.expected_components(
        collect_rows(outputs["line_dedup"], "doc_id", "text")
    )
    assert (
        ids(outputs["near_dedup"])
        == {row[0] for row in components if row[-1]}
        != ids(outputs["line_dedup"])
    )


def test_decontamination_drops_contaminated_documents(outputs):
    contamination_rows = brute_force.expected_contamination(
        collect_rows(outputs["near_dedup"], "doc_id", "text"),
        load_test_rows("benchmark"),
    )
    assert (
        ids(outputs["decontamination"])
        == {row[0] for row in contamination_rows if not row[-1]}
        != ids(outputs["near_dedup"])
    )


def test_run_deterministically_samples_about_half_of_remaining_documents(
    spark, outputs
):
    sampled_ids = ids(corpus_pipeline.run(spark, get_data_dir("sf0.01")))
    remaining_ids = ids(outputs["decontamination"])
    assert sampled_ids == ids(outputs["mixing"]) < remaining_ids and len(
        sampled_ids
    ) == pytest.approx(len(remaining_ids) / 2, rel=0.15)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, rows):
    columns = [
        "string(NULL) AS lang",
        "if(doc_id > 5, 'a', NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    docs = make_docs_with_conflicting_columns(spark, rows).selectExpr("*", *columns)
    outputs = collect_stage_outputs(spark, docs, get_data_dir("sf0.001"))
    assert outputs["decontamination"].columns == docs.columns
    assert collect_rows(outputs["decontamination"], "doc_id", "text") == collect_rows(
        docs.distinct(), "doc_id", "text"
    )
    assert outputs["mixing"].filter("n_tokens = 0").isEmpty()
