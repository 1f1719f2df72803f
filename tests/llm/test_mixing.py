from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_data_dir, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    make_docs_with_conflicting_columns,
)
from waybill.llm import queries
from waybill.llm.mixing import (
    MixtureConfig,
    keyword_topic,
    sample_mixture,
    build_sampling_plan,
    word_count,
)

TARGETS = {
    "source": {"hot": 2, "b": 1, "c": 1},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with a skewed source distribution and languages correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'b' ELSE 'c' END AS source",
        "if(id % 7 < if(source = 'hot', 5, 3), 'en', 'de') AS lang",
        "id % 3 AS topic",
        "10 + id % 11 AS n_tokens",
    )


def sum_tokens_by(plan, column, weight="probability"):
    return dict(
        plan.groupBy(F.col(column).cast("string"))
        .agg(F.expr(f"sum(n_tokens * double({weight}))"))
        .collect()
    )


def test_marginals_meet_targets_and_match_reference_raking(docs):
    plan = build_sampling_plan(docs, MixtureConfig(TARGETS, fraction=0.3))
    token_budget = 0.3 * docs.groupBy().sum("n_tokens").first()[0]
    for column, shares in TARGETS.items():
        expected = {
            value: token_budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert sum_tokens_by(plan, column) == pytest.approx(expected, rel=2e-3)
        assert sum_tokens_by(plan, column, "sampled") == pytest.approx(
            expected, rel=0.04
        )
    assert plan.groupBy().max("probability").first()[0] == 1

    cells = (
        plan.groupBy(F.concat_ws(" ", *TARGETS), "probability")
        .sum("n_tokens")
        .collect()
    )
    tokens, probabilities = (
        {tuple(row[0].split()): row[column] for row in cells} for column in (2, 1)
    )
    assert probabilities == pytest.approx(
        brute_force.raked_probabilities(tokens, list(TARGETS.values()), 0.3), rel=2e-3
    )


def test_join_based_raking_matches_single_task_raking(docs):
    config = MixtureConfig(TARGETS, fraction=0.3, tolerance=0, max_sweeps=2)
    with pytest.warns(UserWarning, match="still moved"):
        plans = [
            build_sampling_plan(docs, replace(config, task_cells=cell_limit)).filter(
                "doc_id < 300"
            )
            for cell_limit in (0, 100)
        ]
    assert_rows_equal(plans[0], collect_rows(plans[1]))


def test_fully_samples_underrepresented_source_and_excludes_unlisted_source(docs):
    sampled_df = sample_mixture(
        docs.repartition(5), MixtureConfig({"source": {"hot": 1, "c": 1}})
    )
    counts = dict(sampled_df.groupBy("source").count().collect())
    assert sampled_df.columns == docs.columns
    assert counts == {"c": 6000, "hot": pytest.approx(15_000, rel=0.03)}


def test_keyword_topic_uses_most_frequent_long_word(spark):
    texts = [
        "harvest the the the harvest weather",
        "harvest",
        "weather\nweather harvest",
        "weather",
        "a b",
        None,
    ]
    actual = collect_rows(
        make_docs_df(spark, texts).select("doc_id", keyword_topic(1000), word_count())
    )
    topics = [topic for _, topic, _ in actual]
    assert topics[0] == topics[1] != topics[2] == topics[3] and topics[4:] == [
        None,
        None,
    ]
    assert [count for *_, count in actual] == [6, 1, 3, 1, 2, 0]


def test_handles_edge_case_rows(spark):
    edge_case_df = make_docs_with_conflicting_columns(
        spark, make_edge_case_rows()
    ).withColumns(
        {
            "source": F.expr("if(doc_id > 6, 'a', NULL)"),
            "n_tokens": F.sign(word_count()),
            "sampled": F.lit("clash"),
        }
    )
    plan = build_sampling_plan(
        edge_case_df, MixtureConfig({"source": None}, fraction=1, temperature=1)
    )
    assert plan.columns == [*edge_case_df.columns, "probability"]
    assert collect_rows(plan.drop("probability")) == collect_rows(
        edge_case_df.withColumn("sampled", F.col("n_tokens") > 0)
    )


def test_handles_empty_input(docs):
    assert sample_mixture(docs.limit(0), MixtureConfig(TARGETS)).isEmpty()


def test_query_applies_temperature_to_marginals_without_python_udfs(spark):
    plan = queries.source_mixture(spark, get_data_dir("sf0.01"))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
    for column in ("source", "lang"):
        available_tokens = sum_tokens_by(plan, column, "1")
        scale = (
            0.5
            * sum(available_tokens.values())
            / sum(tokens**0.5 for tokens in available_tokens.values())
        )
        expected = {
            value: scale * tokens**0.5 for value, tokens in available_tokens.items()
        }
        assert sum_tokens_by(plan, column) == pytest.approx(expected, rel=0.01)
