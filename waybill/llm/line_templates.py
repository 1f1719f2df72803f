"""Line deduplication by log templates, found with a parse tree of fixed depth (after He et al., 2017).

A line is split at white space, and tokens that are plainly values (anything with a digit, addresses, links)
are masked as ``<#>``. The tree leads the line by its number of tokens, then by each of its first ``depth``
tokens, to a *leaf*. Within the leaf, a token that far fewer documents have at its position than have the
line's other tokens is a variable field, and becomes ``<*>``. What is left is the line's template.
The lines of the templates found then leave their leaf and the rest is counted anew, until no more are found, so
that a frequent template hides no rare one.

Counting tokens takes the place of the original's line-by-line merging, so the templates do not depend on the
order of the lines, and a leaf of any size is spread over the cluster. Everything here is built-in SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import evaluate_once, union_all
from waybill.llm import corpus
from waybill.llm.near_duplicates import SimilarityConfig, assign_duplicate_groups
from waybill.operators.skew import join_lookup
from waybill.sources.scratch import snapshot_with_count, snapshot_with_cleanup, snapshot

VALUE_PLACEHOLDER = "<#>"
FIELD_WILDCARD = "<*>"

_BROADCAST_LEAVES = 4_000_000
_WHITESPACE = " \t\x0b\x0c\r"
_VALUE_PATTERN = r"[0-9]|.@.|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are parsed, and when a template recurs.

    At least the share ``similarity`` of the tokens after the first ``depth`` stay as they are. A line is
    generalised if ``telling_tokens`` or more of them stay, however large its leaf. In a large corpus, ordinary
    sentences agree in fewer by chance, so fewer must be common to ``leaf_share`` of those lines of the leaf that
    have no template yet. A template recurs if it has a word of its own and ``min_documents`` different texts
    hold it. Exact copies of a text count once, because otherwise all their lines would go and no copy would be left.
    """

    depth: int = 2
    similarity: float = 0.5
    leaf_share: float = 0.05
    min_documents: int = 5
    telling_tokens: int = 3

    def __post_init__(self):
        if self.depth < 1:
            raise ValueError("the tree needs a depth of at least 1")


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Each line with a recurring template: ``doc_id``, ``line_no`` from 0, ``template`` and its ``n_documents``."""
    return snapshot_with_cleanup(
        docs.sparkSession, lambda: _match_recurring_templates(docs, tree).drop("key")
    )


def build_line_report(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """A row for each input row: ``doc_id``, ``n_lines``, ``dropped_lines`` and the ``text`` without them.

    Lines end at a line feed. A recurring template is dropped everywhere, also where it came first. Blank lines
    stay, as do lines that repeat only within one text. A null text stays null and has no lines; a text that loses
    all lines becomes empty. Ids may be null or repeated.
    """
    return _strip_recurring_lines(docs, tree).select(
        "doc_id", "n_lines", "dropped_lines", "text"
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    max_loss: float = 1.0,
    near_copies: SimilarityConfig | None = None,
) -> DataFrame:
    """All rows and columns, with the texts of :func:`line_report`.

    Give ``near_copies`` if such copies are still to be removed: their lines all recur too, and every one of them
    would be hollowed out. Each group of them then counts as one text, and loses only what it shares with others.
    A text that would lose more than the share ``max_loss`` of its characters is left whole, boilerplate and all.
    """
    spared = F.length("text") < (1 - max_loss) * F.length("row.text")
    row = F.when(spared, F.col("row")).otherwise(
        F.col("row").withField("text", F.col("text"))
    )
    return (
        _strip_recurring_lines(docs, tree, near_copies)
        .select(row.alias("row"))
        .select("row.*")
    )


def _strip_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig,
    near_copies: SimilarityConfig | None = None,
) -> DataFrame:
    numbers = F.sort_array(F.collect_set("line_no")).alias("dropped")
    dropped = snapshot_with_cleanup(
        docs.sparkSession,
        lambda: _match_recurring_templates(docs, tree, near_copies)
        .groupBy("key")
        .agg(numbers),
    )
    others = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return (
        corpus.join_results(corpus.pack_keyed_rows(docs, corpus.doc_id()), dropped)
        .select(
            "*",
            evaluate_once(F.split(F.col("row.text").cast("string"), "\n")).alias(
                "lines"
            ),
        )
        .selectExpr(
            "row",
            "doc_id",
            "bigint(if(row.text <> '', size(lines), 0)) AS n_lines",
            "nvl(dropped, array()) AS dropped_lines",
            f"if(dropped IS NULL, row.text, array_join({others}, '\\n')) AS text",
        )
    )


def _match_recurring_templates(
    docs: DataFrame,
    tree: TemplateTreeConfig,
    near_copies: SimilarityConfig | None = None,
) -> DataFrame:
    lines = (
        docs.select(corpus.doc_id(), corpus.row_key(), corpus.text())
        .withColumn("text_hash", F.xxhash64("text"))
        .select(
            "doc_id",
            "key",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter("line <> ''")
        .withColumn("tokens", evaluate_once(_tokenize("line")))
        .withColumn(
            "leaf",
            F.xxhash64(
                F.size("tokens"),
                *(_mask_value(F.get("tokens", i)) for i in range(tree.depth)),
            ),
        )
        .drop("tokens")
    )
    # Most lines of prose have a leaf nearly to themselves, and need no more parsing.
    busy, n_busy = snapshot_with_count(
        _filter_by_document_frequency(lines, "leaf", tree).select("leaf")
    )
    busy = F.broadcast(busy) if n_busy <= _BROADCAST_LEAVES else busy
    masked = F.array_join(F.transform(_tokenize("line"), _mask_value), " ")
    lines = lines.join(busy, "leaf", "left_semi").withColumn("line", masked)
    if near_copies:
        lines = corpus.join_results(lines, assign_duplicate_groups(docs, near_copies))
        lines = lines.withColumn("text_hash", F.coalesce("group", "text_hash")).drop(
            "group"
        )
    lines = snapshot(lines).withColumn("line_hash", F.xxhash64("line"))

    distinct = lines.groupBy("leaf", "line_hash", "line").agg(
        F.count_distinct("text_hash").alias("n_documents")
    )
    templates = _mine_templates(snapshot(distinct), tree)
    parsed = lines.drop("line").join(templates.drop("template"), ["leaf", "line_hash"])
    names = templates.select("template_hash", "template").distinct()
    recurring = _filter_by_document_frequency(parsed, "template_hash", tree).join(
        names, "template_hash"
    )
    return join_lookup(parsed, recurring, "template_hash").select(
        "doc_id", "key", "line_no", "template", "n_documents"
    )


def _tokenize(line: str) -> Column:
    return F.split(line, r"\s+")


def _mask_value(token: Column) -> Column:
    return F.when(token.rlike(_VALUE_PATTERN), VALUE_PLACEHOLDER).otherwise(token)


def _filter_by_document_frequency(
    lines: DataFrame, column: str, tree: TemplateTreeConfig
) -> DataFrame:
    counts = lines.groupBy(column).agg(
        F.count_distinct("text_hash").alias("n_documents")
    )
    return counts.filter(F.col("n_documents") >= tree.min_documents)


def _mine_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The templates that enough lines have. Each pass takes what is left of the leaves that the last one changed."""
    passes = []
    while True:
        templates = snapshot(
            _assign_templates(lines, tree).withColumn(
                "template_hash", F.xxhash64("template")
            )
        )
        found, n_found = snapshot_with_count(
            _filter_by_line_frequency(templates, "template_hash", tree).drop(
                "n_documents"
            )
        )
        passes.append(found)
        if not n_found:
            break
        changed = join_lookup(
            lines, found.select("leaf").distinct(), "leaf", "left_semi"
        )
        lines, n_left = snapshot_with_count(
            changed.join(found, "line_hash", "left_anti")
        )
        if not n_left:
            break
    return union_all(passes)


def _filter_by_line_frequency(
    lines: DataFrame, column: str, tree: TemplateTreeConfig
) -> DataFrame:
    totals = lines.groupBy(column).agg(F.sum("n_documents").alias("total"))
    return join_lookup(
        lines, totals.filter(F.col("total") >= tree.min_documents), column, "left_semi"
    )


def _assign_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The ``template`` of each distinct masked line that might recur: generalised if it can be, else as it is."""
    # The first token is that of the whole leaf, so it has the greatest support. The line's level is the support
    # that its least share of constant tokens still reaches.
    n_constant = F.ceil(
        tree.similarity * F.greatest(F.size("tokens") - tree.depth, F.lit(0))
    ).cast("int")
    in_leaf = F.get("backed.support", 0)
    level = F.get("backed.support", n_constant)
    fields = f"""array_except(slice(sequence(0, size(tokens) - 1), {tree.depth + 1}, size(tokens)),
                              filter(backed, cell -> 2 * cell.support > level).position)"""
    with_fields = f"""flatten(zip_with(array_prepend(fields, -1), array_append(fields, size(tokens)), (field, next) ->
        concat(if(field < 0, array(), array('{FIELD_WILDCARD}')), slice(tokens, field + 2, next - field - 1))))"""
    is_telling = F.size("tokens") - F.size("fields") - tree.depth >= tree.telling_tokens
    is_backed = (F.col("level") >= tree.min_documents) & (
        is_telling | (F.col("level") >= tree.leaf_share * in_leaf)
    )
    template = F.when(
        is_backed & _has_word("general"), F.array_join("general", " ")
    ).when(
        (F.col("n_documents") >= tree.min_documents) & _has_word("tokens"),
        F.col("line"),
    )
    return (
        lines.join(_find_supported_positions(lines, tree), "line_hash")
        .withColumn("tokens", evaluate_once(F.split("line", " ")))
        .withColumn("level", evaluate_once(level))
        .withColumn("fields", evaluate_once(F.expr(fields)))
        .withColumn("general", evaluate_once(F.expr(with_fields)))
        .select("leaf", "line_hash", "n_documents", template.alias("template"))
        .dropna()
    )


def _find_supported_positions(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """For each line, the ``position`` of each token that others in its leaf share, greatest ``support`` first."""
    cells = (
        lines.select("*", F.posexplode(F.split("line", " ")).alias("position", "token"))
        .filter(f"position = 0 OR position >= {tree.depth}")
        .withColumn("cell", F.xxhash64("leaf", "position", "token"))
    )
    support = cells.groupBy("cell").agg(F.sum("n_documents").alias("support"))
    # A token with less support than this is a field in every template that recurs.
    support = snapshot(support.filter(2 * F.col("support") > tree.min_documents))
    backed = F.sort_array(F.collect_list(F.struct("support", "position")), asc=False)
    return cells.join(support, "cell").groupBy("line_hash").agg(backed.alias("backed"))


def _has_word(tokens: str) -> Column:
    return F.exists(
        tokens, lambda token: ~token.isin(VALUE_PLACEHOLDER, FIELD_WILDCARD)
    )
