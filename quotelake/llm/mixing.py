"""Mix corpus sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import (
    WORD_PATTERN,
    null_safe_key,
    join_lookup,
    checkpoint_to_scratch,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from quotelake.operators.skew import assign_range_slices, with_running_totals

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix`` with the given options, leaving rows unchanged."""
    size = options.pop("size", word_count())
    sized_docs = nest_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size
    )
    return unnest_columns(
        explode_copies(plan_mix(sized_docs, weights, size=F.col("size"), **options))
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, adding a 1-based ``copy`` number."""
    sampled = plan.filter("copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
    trials: int = 32,
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    A budget of ``share`` times the corpus size is split among the sources by ``weights``: either a
    mapping, where missing sources default to 0, or a sequence cycled over the sources in name order.
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one with probability equal to the fractional part. The draw is a hash of the
    document and ``seed``, so results are deterministic regardless of partitioning.

    A single sample can leave a source with few documents far from its target, so each source is
    sampled with ``trials`` seeds and the closest result is used (the first on ties). This biases
    only documents that make up a large part of their source; with one trial, draws are independent.

    ``size`` defaults to the word count but can be another column, such as a token count; null
    counts as 0. A null source is treated as a separate source and sorts last. Sources of size 0 get
    no copies. Rows with null or duplicate ids count normally, and identical rows get equal copies.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_repeats) < 0:
        raise ValueError(
            "weights must be given, and no weight, share or limit may be negative"
        )
    if trials < 1:
        raise ValueError("there must be at least one trial")
    size = F.zeroifnull(word_count() if size is None else size).cast("long")
    sized_docs = nest_columns(docs, key=null_safe_key("source"), size=size)
    sized_docs = sized_docs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "row.doc_id", "key", "size")
    )
    doc_hashes = checkpoint_to_scratch(
        sized_docs.select("key", "row.source", "size", "lot"), "lots"
    )
    source_sizes = doc_hashes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = checkpoint_to_scratch(
        _with_source_weights(
            checkpoint_to_scratch(source_sizes, "source-sizes"), weights
        ),
        "sources",
    )

    size_cap = F.col("source_size") * float(max_repeats)
    target = F.least(
        F.col("weight") * _size_per_weight(sources, size_cap, share), size_cap
    )
    targets = sources.select("key", "source_size", target.alias("target"))
    rates = targets.withColumn(
        "rate", F.zeroifnull(F.try_divide("target", "source_size"))
    )
    rates = checkpoint_to_scratch(_with_best_trial(rates, doc_hashes, trials), "rates")
    plan = join_lookup(sized_docs, rates, "key", "lot").withColumn(
        "copies", F.expr(_copies_expr("trial"))
    )
    return unnest_columns(plan, "size", "source_size", "target", "copies")


def _copies_expr(trial: int | str) -> str:
    """Build SQL that stochastically rounds ``rate`` using a hash of ``lot`` and the trial."""
    uniform_draw = f"shiftrightunsigned(xxhash64(lot, {trial}), 11) / {1 << 53}"
    return f"(int(rate) + int({uniform_draw} < rate - int(rate)))"


def _with_best_trial(rates: DataFrame, doc_hashes: DataFrame, trials: int) -> DataFrame:
    """Add the ``trial`` closest to each source's target, evaluating all in one aggregation."""
    error_exprs = (
        f"abs(sum(size * {_copies_expr(trial)}) - target)"
        for trial in range(1, trials + 1)
    )
    by_source = join_lookup(doc_hashes, rates, "key", "lot").groupBy(rates.columns)
    trial_errors = by_source.agg(F.expr(f"array({', '.join(error_exprs)}) AS misses"))
    best_trial = "int(array_position(misses, array_min(misses))) AS trial"
    return trial_errors.selectExpr(*rates.columns, best_trial)


def _with_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``. There may be too many sources to rank in a single task."""
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(F.lit(source)), float(weight))
            for source, weight in weights.items()
        )
        return source_sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    order = [F.asc_nulls_last("source")]
    ranked = with_running_totals(
        assign_range_slices(source_sizes, [], order), [], order, {"rank": F.lit(1)}
    )
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_idx)
    )


def _size_per_weight(sources: DataFrame, size_cap: Column, share: float) -> float:
    """Compute the size per unit of weight after redistributing the excess of capped sources.

    Each water-filling iteration runs one aggregation and can only cap more sources, so it terminates.
    """
    unit_size = 0.0
    while True:
        is_capped = F.col("weight") * unit_size >= size_cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * share
            - F.zeroifnull(F.sum(F.when(is_capped, size_cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= unit_size:
            return unit_size
        unit_size = remaining_budget / uncapped_weight
