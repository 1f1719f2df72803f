"""Corpus sampling to target mixture weights by iterative proportional fitting (Deming and Stephan, 1940).

Documents with the same value in every dimension, such as source, language and topic, form a *cell*. Cell token
counts are raked: for each dimension in turn, the cells of each value are scaled to match its target, until the
weights converge. A cell's weight, capped at 1, is the sampling probability of its documents.

Only built-in DataFrame functions are used. The corpus is aggregated once; iterations run on the cells only.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm import corpus
from waybill.operators.skew import join_lookup
from waybill.sources.scratch import snapshot_with_count, snapshot_with_cleanup, snapshot

Shares = Mapping[str, float]

_ITERATIONS_PER_JOB = 4
# Without a cap, the weight of a value that cannot reach its target would grow unbounded.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and sampling settings.

    ``targets`` maps each column to the target token shares of its values, compared as strings. Shares are
    normalised over the values present, and unlisted values are not sampled. Pass ``None`` instead of shares to
    flatten the column's observed distribution by ``temperature``, treating null as a separate value. The token
    budget is ``fraction`` of all tokens. Sampling is without replacement: a value with too few tokens is included
    in full, and the others keep their proportions.

    Up to ``task_cells`` cells are raked in a single task and broadcast; larger inputs use joins, with the same result.
    """

    targets: Mapping[str, Shares | None]
    fraction: float = 0.5
    temperature: float = 2.0
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60
    task_cells: int = 100_000


def word_count() -> Column:
    """Count a document's words to approximate its token count without a tokenizer."""
    return F.size(_split_words()).cast("long")


def keyword_topic(n_topics: int = 8, min_length: int = 6) -> Column:
    """Derive a topic for an unlabelled document: the hash bucket of its most frequent long word, or null if none."""
    keyword_hashes = F.transform(
        F.filter(_split_words(), lambda word: F.length(word) >= min_length),
        lambda word: F.hash(word),
    )

    def update_run_state(acc: Column, word_hash: Column) -> Column:
        run_length = F.when(word_hash == acc["word"], acc["run"] + 1).otherwise(1)
        most_frequent = F.when(run_length > acc["longest"], word_hash).otherwise(
            acc["best"]
        )
        return _make_run_state(
            word_hash, run_length, most_frequent, F.greatest(run_length, acc["longest"])
        )

    null_hash = F.lit(None).cast("int")
    top_keyword_hash = F.aggregate(
        F.sort_array(keyword_hashes),
        _make_run_state(null_hash, F.lit(0), null_hash, F.lit(0)),
        update_run_state,
    )["best"]
    return F.pmod(top_keyword_hash, F.lit(n_topics))


def _make_run_state(
    word_hash: Column, run_length: Column, most_frequent: Column, max_run_length: Column
) -> Column:
    return F.struct(
        word_hash.alias("word"),
        run_length.alias("run"),
        most_frequent.alias("best"),
        max_run_length.alias("longest"),
    )


def _split_words() -> Column:
    return F.array_remove(F.split(corpus.text(), r"\s"), "")


def build_sampling_plan(
    docs: DataFrame, config: MixtureConfig, token_count_col: str = "n_tokens"
) -> DataFrame:
    """Return all rows and columns, adding each row's sampling ``probability`` and a ``sampled`` flag.

    Existing columns with either name are replaced. Rows whose ``token_count_col`` is zero or null have
    probability 0. Sampling uses a hash of ``doc_id`` and the seed, so it is deterministic across reruns and task
    retries, and rows with the same ID, including null, get the same random draw.
    """
    flagged_rows = _flag_sampled_rows(docs, config, token_count_col)
    row = (
        F.col("row")
        .withField("probability", F.col("probability"))
        .withField("sampled", F.col("sampled"))
    )
    return flagged_rows.select(row.alias("row")).select("row.*")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, token_count_col: str = "n_tokens"
) -> DataFrame:
    """Return the rows sampled by :func:`build_sampling_plan`, with their original columns."""
    return (
        _flag_sampled_rows(docs, config, token_count_col)
        .filter("sampled")
        .select("row.*")
    )


def _flag_sampled_rows(
    docs: DataFrame, config: MixtureConfig, token_count_col: str
) -> DataFrame:
    if not config.targets or not 0 < config.fraction <= 1:
        raise ValueError(
            "a mixture needs a column to balance and a fraction above 0 and up to 1"
        )
    if any(
        share < 0
        for shares in config.targets.values()
        for share in (shares or {}).values()
    ):
        raise ValueError("target shares must not be negative")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array(*(F.col(name).cast("string") for name in config.targets)).alias("cell"),
        F.greatest(F.col(token_count_col).cast("long"), F.lit(0)).alias("tokens"),
        (
            F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), corpus.doc_id()), 11)
            / 2**53
        ).alias("draw"),
    )
    cells, n_cells = snapshot_with_count(
        rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    )
    fits_single_task = n_cells <= config.task_cells
    rates = snapshot_with_cleanup(
        docs.sparkSession,
        lambda: _rake(cells, config, fits_single_task).select(
            "cell", _sampling_rate().alias("rate")
        ),
    )
    return (
        rows.join(F.broadcast(rates) if fits_single_task else rates, "cell", "left")
        .withColumn("probability", F.expr("if(tokens > 0, rate, 0)"))
        .withColumn("sampled", F.col("draw") < F.col("probability"))
    )


def _sampling_rate() -> Column:
    return F.least("weight", F.lit(1.0))


def _rake(cells: DataFrame, config: MixtureConfig, fits_single_task: bool) -> DataFrame:
    """Fit each cell's ``weight``, stopping once the fraction of tokens an iteration reallocates is within tolerance."""
    cells = _with_targets(cells, config, fits_single_task).withColumn(
        "weight", F.lit(float(config.fraction))
    )
    for iteration in range(1, config.max_sweeps + 1):
        cells = cells.withColumn("before", _sampling_rate())
        for axis in range(len(config.targets)):
            scaled_weight = F.col("weight") * F.coalesce(
                F.try_divide(f"target_{axis}", "margin"), F.lit(1.0)
            )
            cells = _with_marginal_total(
                cells, axis, F.col("tokens") * _sampling_rate(), fits_single_task
            )
            cells = cells.withColumn(
                "weight", F.least(scaled_weight, F.lit(_MAX_WEIGHT))
            ).drop("margin")
        if (
            fits_single_task
            and iteration % _ITERATIONS_PER_JOB
            and iteration < config.max_sweeps
        ):
            continue
        cells = snapshot(cells)
        (relative_change,) = cells.select(
            F.sum(F.col("tokens") * F.abs(_sampling_rate() - F.col("before")))
            / F.sum("tokens")
        ).first()
        if (relative_change or 0) <= config.tolerance:
            return cells
    warnings.warn(
        f"the weights still moved after {config.max_sweeps} sweeps; the targets may contradict each other"
    )
    return cells


def _with_targets(
    cells: DataFrame, config: MixtureConfig, fits_single_task: bool
) -> DataFrame:
    """Add a ``target_<axis>`` column per dimension with the target token count for the cell's value."""
    for axis, shares in enumerate(config.targets.values()):
        if shares is None:
            raw_share = F.pow("margin", 1 / config.temperature)
        else:
            map_entries = chain.from_iterable(
                (F.lit(str(value)), F.lit(float(share)))
                for value, share in shares.items()
            )
            share_map = F.create_map(*map_entries).cast("map<string, double>")
            raw_share = F.coalesce(
                F.try_element_at(share_map, F.col("cell")[axis]), F.lit(0.0)
            )
        # Prorate each value's share across its cells, so summing over cells gives the total share of all values.
        share_columns = {
            f"wish_{axis}": raw_share,
            f"part_{axis}": raw_share * F.col("tokens") / F.col("margin"),
        }
        cells = (
            _with_marginal_total(cells, axis, F.col("tokens"), fits_single_task)
            .withColumns(share_columns)
            .drop("margin")
        )
    cells = snapshot(cells)
    axes = range(len(config.targets))
    total_tokens, *share_totals = cells.select(
        F.sum("tokens"), *(F.sum(f"part_{axis}") for axis in axes)
    ).first()
    token_budget = config.fraction * (total_tokens or 0)
    targets = (
        (F.col(f"wish_{axis}") * (token_budget / (share_totals[axis] or 1))).alias(
            f"target_{axis}"
        )
        for axis in axes
    )
    return cells.select("cell", "tokens", *targets)


def _with_marginal_total(
    cells: DataFrame, axis: int, amount: Column, fits_single_task: bool
) -> DataFrame:
    """Add ``margin``, the sum of ``amount`` over all cells with the same value in dimension ``axis``."""
    # A single-element array makes the key null-safe, since nulls inside arrays compare as equal.
    group_key = F.slice("cell", axis + 1, 1)
    if fits_single_task:
        return cells.coalesce(1).withColumn(
            "margin", F.sum(amount).over(Window.partitionBy(group_key))
        )
    cells = cells.withColumn("value", group_key)
    return join_lookup(
        cells, cells.groupBy("value").agg(F.sum(amount).alias("margin")), "value"
    ).drop("value")
