"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document, and a label model fitted to all votes converts them into
probabilistic labels. These train a logistic regression on hashed features, which can also score texts on which every
labelling function abstains.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from shelfwork.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    WordFeatures,
    logit,
    sigmoid,
)
from shelfwork.llm.tasks import (
    Columns,
    lists,
    map_groups,
    map_texts,
    prepare_workers,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.words import mix64, segment_sums
from shelfwork.operators.scratch import materialize

# Maximum number of distinct texts, sampled by hash, used to train the scorer, and the approximate number per task.
MAX_TRAINING_TEXTS, TEXTS_PER_TASK = 24_000, 2_000

FEATURE_BITS = 18
THRESHOLD = 0.5

# Added to the word count when normalizing feature counts, so that very short texts score close to the prior.
_DAMPING_WORDS = 4

_ITERATIONS = 80
_STEP = 4.0
_MOMENTUM = 0.9
_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the logistic regression weights of the hashed features."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        word_features = WordFeatures(texts)
        n_words = np.diff(word_features.bounds)
        evidence = segment_sums(
            self.weights[_hash_features(word_features)].sum(axis=0),
            word_features.bounds,
        ) / (n_words + _DAMPING_WORDS)
        return np.where(
            n_words > 0, sigmoid(logit(self.labels.good_share) + evidence), 0.0
        )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document's ``text`` and return its ``doc_id``, a ``quality`` from 0 to 1, and a ``kept`` flag.

    If no ``model`` is given, one is trained on ``docs``. Null or blank texts score 0, and ``threshold`` is inclusive.
    Rows are scored independently, so null IDs and duplicate rows pass through, and empty input produces empty output.
    Texts are never truncated, and other columns are ignored regardless of name.
    """
    quality = _predict_quality(docs, model or train_quality_model(docs))
    return docs.select("doc_id", quality.alias("quality")).withColumn(
        "kept", col("quality") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``classify_quality`` keeps, preserving all columns. The filter needs no shuffle."""
    return docs.filter(
        _predict_quality(docs, model or train_quality_model(docs)) >= threshold
    )


def train_quality_model(
    docs: DataFrame,
    labelling_fns: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    max_training_texts: int = MAX_TRAINING_TEXTS,
) -> QualityModel:
    """Fit the label model on the votes for all distinct texts, and the scorer on up to ``max_training_texts`` of them.

    Texts are deduplicated so that a heavily duplicated text cannot dominate training. Null or blank texts get no votes,
    and texts are never truncated. Empty input produces a model that scores 0.5 for any text containing words.
    Only ``text`` is read, so other columns may have any name.
    """
    texts = docs.select(text_bytes(), xxhash64(text_bytes()).alias("draw"))

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        votes = WordFeatures(batch["text"]).votes(labelling_fns)
        return batch["draw"], lists(
            len(labelling_fns) * np.arange(len(batch) + 1), votes.ravel()
        )

    votes = materialize(
        map_texts(texts, compute_votes, "draw long, votes array<tinyint>").distinct()
    )
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], np.int8).reshape(
        -1, len(labelling_fns)
    )
    label_model = LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts], float)
    )

    def fit_group(group: pa.Table) -> Columns:
        weights = _fit_scorer(group.sort_by("draw"), labelling_fns, label_model)
        return np.flatnonzero(weights), weights[weights != 0] * len(group) / sample_size

    sample_size, max_hash = _find_sample_cutoff(
        votes, sum(count for _, count in pattern_counts), max_training_texts
    )
    sample = texts.filter(col("draw") <= lit(max_hash)).distinct()
    sample = sample.withColumn(
        "task", pmod("draw", lit(sample_size // TEXTS_PER_TASK or 1))
    )
    partial_weights = map_groups(
        sample, ["task"], fit_group, "feature int, weight double"
    )
    avg_weights = (
        partial_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)


def _find_sample_cutoff(
    votes: DataFrame, n_texts: int, target_size: int
) -> tuple[int, int | None]:
    """Return the sample size and the largest hash (``draw``) in the sample.

    Hashes are uniform, so rows can be prefiltered to about twice ``target_size`` before per-task results are merged.
    """
    fraction = (2 * target_size + 100) / max(n_texts, 1)
    candidates = votes.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    return tuple(
        candidates.orderBy("draw")
        .limit(target_size)
        .agg(F.count("*"), F.max("draw"))
        .first()
    )


def _predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.score(batch["text"])
            for batch in slice_batches_by_bytes([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([[], *scores]))

    return quality_udf(text_bytes())


def _hash_features(word_features: WordFeatures) -> np.ndarray:
    """Return three hashed feature indices per word: the word, its shape and stop-word flag, and its repetition flags."""
    flags = (
        word_features.is_fresh_prose
        + np.uint64(2) * word_features.repeats_phrase
        + np.uint64(4) * word_features.echoes_word
    )
    shapes = np.where(
        word_features.repeats_phrase,
        0,
        word_features.shapes << 1 | word_features.is_stop_word,
    ) + np.uint64(8)
    return (
        np.stack([word_features.hashes, mix64(shapes), mix64(flags)])
        >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)


def _fit_scorer(
    texts: pa.Table,
    labelling_fns: tuple[LabellingFunction, ...],
    label_model: LabelModel,
) -> np.ndarray:
    """Fit a logistic regression to the posterior labels by gradient descent with momentum, starting from the prior."""
    training_batches = []
    for batch in slice_batches_by_bytes(texts.to_batches()):
        word_features = WordFeatures(batch["text"])
        n_words = np.diff(word_features.bounds)
        doc_idx = np.repeat(np.arange(len(batch)), n_words)
        doc_feature_keys, counts = np.unique(
            doc_idx << FEATURE_BITS | _hash_features(word_features), return_counts=True
        )
        doc_idx, feature_idx = np.divmod(doc_feature_keys, 1 << FEATURE_BITS)
        bounds = doc_idx.searchsorted(np.arange(len(batch) + 1))
        values = counts / (n_words[doc_idx] + _DAMPING_WORDS)
        training_batches.append(
            (
                label_model.posterior(word_features.votes(labelling_fns)),
                bounds,
                feature_idx,
                values,
            )
        )

    weights, velocity = np.zeros((2, 1 << FEATURE_BITS))
    for _ in range(_ITERATIONS):
        gradient = _PENALTY * weights
        for targets, bounds, feature_idx, values in training_batches:
            errors = (
                sigmoid(
                    logit(label_model.good_share)
                    + segment_sums(weights[feature_idx] * values, bounds)
                )
                - targets
            )
            np.add.at(
                gradient,
                feature_idx,
                np.repeat(errors / len(texts), np.diff(bounds)) * values,
            )
        velocity = _MOMENTUM * velocity - _STEP * gradient
        weights += velocity
    return weights
