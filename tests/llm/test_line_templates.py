import random
from collections import Counter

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
from waybill.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    build_line_report,
    find_recurring_lines,
)


def test_generalizes_variable_fields_and_separates_templates_in_same_leaf(spark):
    def make_page(n):
        name, topic = generate_text(500 + n, 2).split()
        byline = (
            f"Posted by {name} on 2026-03-0{n % 9} in news"
            if n % 2
            else f"Posted by our staff for {topic} fans"
        )
        return f"{generate_text(n, 12)}\n{byline}\n  Write to {name}@example.com\r"

    docs = make_docs_df(
        spark, [*map(make_page, range(12)), f"Posted by {generate_text(99, 5)}"]
    )
    assert collect_rows(
        find_recurring_lines(docs).groupBy("line_no", "template", "n_documents").count()
    ) == [
        (1, "Posted by <*> on <#> in news", 6, 6),
        (1, "Posted by our staff for <*> fans", 6, 6),
        (2, "Write to <#>", 12, 12),
    ]


def test_finds_rare_template_sharing_leaf_with_frequent_template(spark):
    words = generate_text(7, 200).split()
    frequent = [
        f"Posted by our staff for {word} fans\nSent by the desk\n1 2 INFO {word} came in"
        for word in words
    ]
    rare = [
        f"Posted by {word} on 2026-03-01 in news\nSent by {word} today\n1 2 WARN no {word} left"
        for word in words
    ]
    recurring_df = find_recurring_lines(
        make_docs_df(spark, [*rare[:6], *frequent])
    ).filter("doc_id < 6")
    assert collect_rows(
        recurring_df.groupBy("line_no", "template", "n_documents").count()
    ) == [
        (0, "Posted by <*> on <#> in news", 6, 6),
        (1, "Sent by <*> today", 6, 6),
        (2, "<#> <#> WARN no <*> left", 6, 6),
    ]


def test_finds_rare_template_among_many_lines_with_same_prefix(spark):
    rare = [
        f"Posted by {word} on 2026-03-01 in news"
        for word in generate_text(7, 5).split()
    ]
    recurring_df = find_recurring_lines(
        make_docs_df(
            spark,
            [*rare, *(f"Posted by {generate_text(100 + n, 5)}" for n in range(300))],
        )
    )
    assert collect_rows(recurring_df, "doc_id", "template") == [
        (n, "Posted by <*> on <#> in news") for n in range(5)
    ]


def test_cleaned_text_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(1)
    words = [*"aaaaaabbb7", *generate_text(1, 12).split()]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(3000)]
    docs = [(n, "\n".join(lines[6 * n : 6 * n + 6])) for n in range(500)]
    assert_rows_equal(
        drop_recurring_lines(make_docs_df(spark, docs)),
        brute_force.strip_template_lines(docs),
    )


def test_frequent_prefix_alone_does_not_form_template(spark):
    verbs = generate_text(1, 40).split()
    assert find_recurring_lines(
        make_docs_df(
            spark, [f"It is {verbs[n % 40]} {generate_text(n, 1)}" for n in range(800)]
        )
    ).isEmpty()


def test_drops_only_recurring_lines(spark):
    bodies = [
        f"{generate_text(n, 9)}\n\n{n} {n}.5\n{generate_text(50 + n, 9)}"
        for n in range(5)
    ]
    rare = [f"{generate_text(20 + n, 9)}\nSeen four times" for n in range(4)]
    unchanged = [*rare, "again\n" * 20, *[generate_text(30, 9)] * 20]
    docs = make_docs_df(
        spark,
        [
            *(f"Home\n{body}\nAll rights reserved." for body in bodies),
            *unchanged,
            "Home\nHome",
        ],
    )
    report = collect_rows(build_line_report(docs))
    assert [row[-1] for row in report] == [*bodies, *unchanged, ""]
    assert report[0][:3] == (0, 6, [0, 5])


def test_max_loss_preserves_content_shared_by_near_duplicates(spark):
    near_duplicates = [
        f"{generate_text(1, 50)}\n{generate_text(10 + n, 3)}" for n in range(5)
    ]
    pages = [generate_text(20 + n, 50) for n in range(5)]
    cleaned_df = drop_recurring_lines(
        make_docs_df(spark, [*near_duplicates, *(f"Home\n{page}" for page in pages)]),
        max_loss=0.5,
    )
    assert [text for _, text in collect_rows(cleaned_df)] == [*near_duplicates, *pages]


def test_shallower_tree_generalizes_earlier_fields(spark):
    docs = make_docs_df(
        spark, [f"User {generate_text(n, 1)} has left" for n in range(3)]
    )
    recurring_df = find_recurring_lines(
        docs, TemplateTreeConfig(depth=1, min_documents=3)
    )
    assert collect_rows(recurring_df, "template") == [("User <*> has left",)] * 3


def test_preserves_edge_case_rows_and_columns(spark):
    rows_with_footer = [
        (doc_id, f"{text}\nPage {len(text)} of the site" if text else text)
        for doc_id, text in make_edge_case_rows()
    ]
    cleaned_df = drop_recurring_lines(
        make_docs_with_conflicting_columns(spark, rows_with_footer)
    )
    assert collect_rows(cleaned_df) == collect_rows(
        make_docs_with_conflicting_columns(spark, make_edge_case_rows())
    )


def test_handles_empty_table(spark):
    assert drop_recurring_lines(make_docs_df(spark, [])).isEmpty()


def test_query_drops_all_boilerplate_with_few_false_positives(spark):
    texts = dict(load_test_rows("documents"))
    doc_frequency = Counter(
        line for text in set(texts.values()) for line in set(text.split("\n"))
    )
    report = queries.template_lines(spark, get_data_dir("sf0.01")).collect()
    n_boilerplate = sum(
        doc_frequency[line] >= 5 for text in texts.values() for line in text.split("\n")
    )
    assert {row.doc_id: row.text for row in report} == dict(
        brute_force.strip_template_lines(texts.items())
    )
    assert not any(
        doc_frequency[line] >= 5 for row in report for line in row.text.split("\n")
    )
    assert (
        0 < n_boilerplate <= sum(row.n_dropped for row in report) <= 1.2 * n_boilerplate
    )
