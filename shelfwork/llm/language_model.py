"""Document scoring with a log-bilinear language model trained on the corpus itself.

The model is class-factored. Given the preceding tokens, it predicts a token's symbol (see ``vocabulary``) and, if that
symbol is a class, the word within the class (see ``rare_words``). Both factors are trained by noise-contrastive
estimation and normalised exactly. Every training token has its own output embedding. As context, a rare token uses the
embedding of its class.

The symbol model is small enough to broadcast, so training is data-parallel. Documents are grouped by hash, independent
of input partitioning, and each group trains a replica. After every round, each embedding is averaged across replicas,
weighted by how often each replica saw it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelfwork.llm.log_bilinear import LogBilinear, Predictor
from shelfwork.llm.rare_words import (
    DISCOUNT,
    SCORE_SUMS_SCHEMA,
    score_rare_words,
    train_rare_words,
)
from shelfwork.llm.tasks import (
    Columns,
    map_partitions,
    stream_groups,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.vocabulary import (
    CONTEXT_TOKENS,
    SymbolTable,
    Vocabulary,
    count_vocabulary,
    encode_texts,
)
from shelfwork.llm.word_trees import Forest
from shelfwork.llm.words import segment_sums
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import freeing_shuffles, materialize

DIMENSIONS = 8

# Token limit for the first round, and the factor by which the cumulative token count grows each round.
# Short early rounds align the embedding dimensions across replicas, so that later averaging is meaningful.
FIRST_ROUND_TOKENS, ROUND_GROWTH = 1 << 16, 8

# Target number of tokens per training group, and the minimum number of groups per round.
GROUP_TOKENS, MIN_GROUPS = 1 << 22, 4


@dataclass(frozen=True)
class LanguageModel:
    """A ``vocabulary``, the ``network`` that predicts its symbols, and the within-class ``rare_words`` table."""

    vocabulary: Vocabulary
    network: LogBilinear
    rare_words: DataFrame


def train_language_model(
    docs: DataFrame, n_frequent: int | None = None, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Compute exact token counts for ``docs`` (doc_id, text) and train a model for one epoch.

    Null or blank text is encoded as just the end token. Duplicate rows each count, and null ids get no special
    handling. Texts and words are never truncated. Empty input gives a model with an empty vocabulary, and extra columns
    are ignored regardless of name. Input partitioning affects only the order in which rare words are processed.
    """
    with freeing_shuffles(docs.sparkSession):
        vocabulary = count_vocabulary(docs, n_frequent)
        return _train_model(
            _encode_documents(docs, vocabulary.symbols, lit(True)),
            vocabulary,
            dimensions,
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and three log10 scores for each row of ``docs`` (doc_id, text).

    ``n_known`` counts the tokens seen in training. ``score`` is the log probability of the text under the model, and
    ``context_gain`` is the network's improvement over the unigram prior. ``base_score`` is a unigram baseline with
    add-one smoothing.

    Null or blank text is encoded as just the end token. There is one output row per input row, including duplicates and
    null ids. Texts and words are never truncated, and an out-of-vocabulary word is scored as the unknown word of its
    class. Empty input gives empty output, and extra columns are ignored regardless of name.
    """
    return _score_encoded(
        _encode_documents(docs, model.vocabulary.symbols, lit(False)), model
    )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    n_frequent: int | None = None,
    dimensions: int = DIMENSIONS,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``is_training`` and score all ``docs``, sharing a single encoding pass."""
    with freeing_shuffles(docs.sparkSession):
        vocabulary = count_vocabulary(docs.filter(is_training), n_frequent)
        encoded = _encode_documents(docs, vocabulary.symbols, is_training)
        model = _train_model(encoded, vocabulary, dimensions)
    return model, _score_encoded(encoded, model)


def _encode_documents(
    docs: DataFrame, symbols: SymbolTable, is_training: Column
) -> DataFrame:
    """Encode each text as symbols, adding a unique ``row`` id and, for training rows, a sampling hash (``draw``)."""
    sampling_hash = when(is_training, xxhash64("doc_id", text_bytes()))
    encoded = encode_texts(
        docs.select(
            struct("doc_id", sampling_hash.alias("draw")).alias("key"), text_bytes()
        ),
        symbols,
    )
    return materialize(
        encoded.select("key.*", "*", monotonically_increasing_id().alias("row")).drop(
            "key"
        )
    )


def _train_model(
    encoded: DataFrame, vocabulary: Vocabulary, dimensions: int
) -> LanguageModel:
    symbols = vocabulary.symbols
    train_docs = encoded.filter("draw IS NOT NULL")
    predictor = Predictor.untrained(symbols.start + 1, CONTEXT_TOKENS, dimensions)
    network = LogBilinear.untrained(predictor, Forest.of([symbols.counts + DISCOUNT]))

    cutoffs = [1.0]
    quantile = shiftrightunsigned("draw", 32) / 2**32
    while cutoffs[0] * vocabulary.n_tokens > FIRST_ROUND_TOKENS:
        cutoffs.insert(0, cutoffs[0] / ROUND_GROWTH)
    for round_id, (lower, upper) in enumerate(pairwise([0.0, *cutoffs])):
        n_groups = max(
            ceil((upper - lower) * vocabulary.n_tokens / GROUP_TOKENS), MIN_GROUPS
        )
        network = _train_round(
            train_docs.filter((lower <= quantile) & (quantile < upper)),
            round_id,
            n_groups,
            symbols,
            network,
        )
    return LanguageModel(
        vocabulary,
        network,
        materialize(train_rare_words(train_docs, vocabulary, network.predictor)),
    )


def _train_round(
    encoded: DataFrame,
    round_id: int,
    n_groups: int,
    symbols: SymbolTable,
    initial_network: LogBilinear,
) -> LogBilinear:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (symbols, initial_network)
    )

    def train_group(
        group_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        symbols = broadcast_model.value[0]
        network = broadcast_model.value[1].copy()
        rng = np.random.default_rng([round_id, group_id])
        for batch in slice_batches_by_bytes(batches, column="symbols"):
            contexts, targets, _ = symbols.read(batch)
            network.train(contexts, targets, rng)
        for table_id, table in enumerate(network.tables):
            rows = np.flatnonzero(table.n_seen)
            yield np.full(len(rows), table_id), rows, table.n_seen[rows], table.squares[
                rows
            ], *table.values[rows].T

    state_cols = [
        "squares",
        *(
            f"value_{dimension}"
            for dimension in range(initial_network.outputs.values.shape[1])
        ),
    ]
    schema = ", ".join(
        ["table int, row int, n_seen long", *(f"{name} float" for name in state_cols)]
    )
    groups = encoded.select(
        pmod("draw", lit(n_groups)).cast("int").alias("group"), "draw", "symbols"
    )
    weighted_means = (
        expr(f"float(sum(double({name}) * n_seen) / sum(n_seen)) AS {name}")
        for name in state_cols
    )
    averaged = (
        stream_groups(groups, "group", n_groups, ["draw"], train_group, schema)
        .groupBy("table", "row")
        .agg(*weighted_means)
    )
    table_ids, rows, squared_grads, *values = (
        column.to_numpy() for column in averaged.toArrow().columns
    )
    broadcast_model.destroy()

    network = initial_network.copy()
    values = np.column_stack(values)
    for table_id, table in enumerate(network.tables):
        in_table = table_ids == table_id
        table.squares[rows[in_table]], table.values[rows[in_table]] = (
            squared_grads[in_table],
            values[in_table],
        )
    return network


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (vocabulary.symbols, model.network)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        symbols, network = broadcast_model.value
        log_counts = np.log10(symbols.counts + 1) * (
            np.arange(symbols.start) >= symbols.n_classes
        )
        for batch in slice_batches_by_bytes(batches, column="symbols"):
            contexts, targets, doc_offsets = symbols.read(batch)
            token_metrics = (
                targets >= symbols.n_classes,
                log_counts[targets],
                *network.log_probabilities(contexts, targets),
            )
            yield batch["row"], batch["doc_id"], np.diff(doc_offsets), *(
                segment_sums(values, doc_offsets) for values in token_metrics
            )

    texts = encoded.select("row", "doc_id", "symbols")
    symbol_scores = map_partitions(
        texts,
        score_partition,
        f"row long, doc_id {texts.dtypes[1][1]}, n_tokens long, {SCORE_SUMS_SCHEMA}",
    )
    rare_word_scores = score_rare_words(
        encoded, model.rare_words, vocabulary.symbols, model.network.predictor
    )
    log_total = log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    return (
        union_all(symbol_scores, rare_word_scores)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("log_counts") - F.sum("n_tokens") * log_total).alias("base_score"),
            F.sum("score").alias("score"),
            (F.sum("score") - F.sum("prior_score")).alias("context_gain"),
        )
        .drop("row")
    )
