"""Weighted source mixing by hash-based sampling, using only DataFrame functions and without sorting documents.

A source's target size is split into full epochs and a remainder. Each document has a deterministic sampling hash
(``draw``), and documents that hash below the source's threshold fill the remainder. A histogram of word counts by hash
prefix locates the bucket containing the threshold, and only that bucket is refined further. Sampling is monotonic in
the budget, so the mixes for different budgets are nested.

Per-source data is never collected to the driver, so there is no limit on the number of sources.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    expr,
    inline,
    lead,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelfwork.llm.tasks import text_bytes
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize, materialize_and_measure

MAX_EPOCHS = 2

# Width of the sampling hash, and the number of threshold bits resolved by each histogram pass.
DRAW_BITS, BUCKET_BITS = 60, 10

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the number of ``copies`` to sample for each row of ``docs`` (doc_id, text, source) and each ``budget``.

    A document's ``size`` is its word count, split on ASCII whitespace, and a budget is a multiple of the total size.
    The budget is allocated to sources by ``weights`` (source, weight). Each ``target`` is capped at ``max_epochs``
    times ``source_size``, and the excess is redistributed to the other sources. Documents are never split, so a source
    deviates from its target by at most half a document. The result is deterministic for a given ``seed``, regardless
    of input partitioning.

    Null or blank text has size 0, and null is treated as a separate source. Sources without a positive weight are not
    sampled, and duplicate weights are summed. Every input row gets its own result, even if its id is null. Rows with
    the same id and text have the same hash, so they are included or excluded together as one document. Texts are never
    truncated, empty input gives empty output, and extra columns are ignored regardless of name.
    """
    hashed_docs = materialize(
        docs.select("doc_id", _source_key(), _size(), _sampling_hash(seed))
    )
    thresholds = _compute_sampling_thresholds(hashed_docs, weights, budgets, max_epochs)
    return spread_join(hashed_docs, thresholds, "key", by="draw").select(
        "doc_id", "key.source", "budget", "size", "source_size", "target", _copies()
    )


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, with all columns, repeated by the number of copies ``mix_sources`` assigns it."""
    hashed_docs = materialize(docs.select(_source_key(), _size(), _sampling_hash(seed)))
    thresholds = _compute_sampling_thresholds(
        hashed_docs, weights, [budget], max_epochs
    )
    keyed_rows = docs.select(
        _source_key(), _sampling_hash(seed), struct("*").alias("row")
    )
    with_thresholds = spread_join(
        keyed_rows, thresholds, "key", by="draw", keys_like=hashed_docs
    )
    return with_thresholds.select(inline(array_repeat("row", _copies())))


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` from ``weight_cycle`` round-robin, in code point order with null last."""
    sources = number_rows(
        materialize(docs.select("source").distinct()), [], [asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        lit(list(weight_cycle))[
            ((col("place") - 1) % len(weight_cycle)).cast("int")
        ].alias("weight"),
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _size() -> Column:
    return (
        regexp_count(text_bytes().cast("string"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_bytes()), 64 - DRAW_BITS
    ).alias("draw")


def _copies() -> Column:
    return expr("epochs + int(draw < threshold) AS copies")


def _compute_sampling_thresholds(
    hashed_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int,
) -> DataFrame:
    """Compute the ``target``, full ``epochs`` and hash ``threshold`` for the remainder, per source and budget."""
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs at least one budget, none below 0, and at least one epoch"
        )
    shift = DRAW_BITS - BUCKET_BITS
    histogram = materialize(_histogram(hashed_docs, shift))
    targets = materialize(
        _compute_source_targets(
            _join_source_weights(histogram, weights), sorted(set(budgets)), max_epochs
        )
        .withColumn("epochs", expr("int(coalesce(try_divide(target, source_size), 0))"))
        .withColumn("remainder", expr("greatest(target - epochs * source_size, 0)"))
    )
    pending = targets.withColumn("parent", lit(0).cast("long"))
    resolved = []
    threshold_expr = "first + int(2 * remainder > size) AS threshold"
    while True:
        boundaries, n_pending = materialize_and_measure(
            _find_boundary_buckets(pending, histogram), "count_if(first < last)"
        )
        resolved.append(
            boundaries.filter("first = last").selectExpr(
                *targets.columns, threshold_expr
            )
        )
        if not n_pending:
            return materialize(union_all(*resolved).drop("remainder"))
        pending = boundaries.filter("first < last").selectExpr(
            *targets.columns, "bucket AS parent"
        )
        bucketed = hashed_docs.select(
            "key", "size", "draw", shiftright("draw", shift).alias("parent")
        )
        hashed_docs = materialize(bucketed.join(pending, ["key", "parent"], "semi"))
        shift -= BUCKET_BITS
        histogram = _histogram(hashed_docs, shift)


def _histogram(hashed_docs: DataFrame, shift: int) -> DataFrame:
    """Return the word count, hash range (``first``, ``last``) and parent bucket per source and hash-prefix bucket."""
    buckets = hashed_docs.groupBy("key", shiftright("draw", shift).alias("bucket"))
    bucket_stats = buckets.agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("first"),
        F.max("draw").alias("last"),
    )
    return bucket_stats.withColumn("parent", shiftright("bucket", BUCKET_BITS))


def _find_boundary_buckets(targets: DataFrame, histogram: DataFrame) -> DataFrame:
    """Find the bucket containing each target's threshold, subtracting earlier buckets' sizes from ``remainder``."""
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    return (
        targets.join(histogram, ["key", "parent"])
        .withColumn(
            "remainder",
            col("remainder") - (F.sum("size").over(bucket_window) - col("size")),
        )
        .withColumn("is_last", lead("bucket").over(bucket_window).isNull())
        .filter("remainder >= 0 AND (remainder < size OR is_last)")
    )


def _join_source_weights(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = histogram.groupBy("key").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    return materialize(sizes.join(positive_weights, "key", "left"))


def _compute_source_targets(
    sources: DataFrame, budgets: list[float], max_epochs: int
) -> DataFrame:
    size_cap = col("source_size") * max_epochs
    budget_rates = [
        struct(lit(float(budget)), lit(_words_per_weight(sources, size_cap, budget)))
        for budget in budgets
    ]
    target = when(
        col("weight").isNotNull(), least(col("level") * col("weight"), size_cap)
    ).otherwise(0.0)
    by_budget = sources.select(
        "*", inline(array(*budget_rates)).alias("budget", "level")
    )
    return by_budget.select("key", "budget", "source_size", target.alias("target"))


def _words_per_weight(sources: DataFrame, size_cap: Column, budget: float) -> float:
    """Compute the words allocated per unit of weight by water-filling.

    The excess from sources at their ``size_cap`` is redistributed until no additional source is capped.
    """
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = size_cap <= rate * col("weight")
        n_capped, total_size, capped_size, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if uncapped_weight is None:
            return inf
        if n_capped <= prev_n_capped:
            return rate
        rate = (budget * total_size - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped
