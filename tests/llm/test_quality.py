from math import prod

import numpy as np
import pyarrow as pa
import pytest

from shelfwork.llm import quality
from shelfwork.llm.labellers import (
    LABELLING_FUNCTIONS,
    PRIOR_ACCURACY,
    PRIOR_VOTES,
    LabelModel,
    WordFeatures,
)
from shelfwork.llm.quality import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from shelfwork.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return [
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(sample):
    docs, labels = sample
    return train_quality_model(
        docs.join(labels, "doc_id", "anti"), max_training_texts=400
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and label_model.good_share == pytest.approx(0.7, abs=0.02)


def test_scores_match_single_node_reference(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.001"), "documents")
    features_by_text = {
        text: WordFeatures(pa.array([text.encode()]))
        for (text,) in collect_sorted_rows(docs, "text")
    }
    label_matrix = [
        word_features.votes(LABELLING_FUNCTIONS)[0].tolist()
        for word_features in features_by_text.values()
    ]

    def compute_posterior(votes):
        pos_likelihood, neg_likelihood = (
            prod(
                p_correct if vote == label else 1 - p_correct
                for vote, p_correct in zip(votes, accuracies)
                if vote
            )
            for label in (1, -1)
        )
        return (
            prior
            * pos_likelihood
            / (prior * pos_likelihood + (1 - prior) * neg_likelihood)
        )

    prior, accuracies = 0.5, [PRIOR_ACCURACY] * len(LABELLING_FUNCTIONS)
    for _ in range(100):
        posteriors = list(map(compute_posterior, label_matrix))
        p_correct = [
            [p if vote > 0 else 1 - p for vote, p in zip(values, posteriors) if vote]
            for values in zip(*label_matrix)
        ]
        accuracies = [
            (sum(values) + PRIOR_ACCURACY * PRIOR_VOTES) / (len(values) + PRIOR_VOTES)
            for values in p_correct
        ]
        prior = (sum(posteriors) + 1) / (len(posteriors) + 2)

    hashed_features = [
        quality._hash_features(word_features)
        for word_features in features_by_text.values()
    ]
    feature_ids = np.unique(np.hstack(hashed_features))
    feature_matrix = np.array(
        [
            np.bincount(
                feature_ids.searchsorted(values.ravel()), minlength=len(feature_ids)
            )
            for values in hashed_features
        ]
    )
    feature_matrix = feature_matrix / [
        [values.shape[1] + quality._DAMPING_WORDS] for values in hashed_features
    ]
    targets, (weights, velocity) = list(map(compute_posterior, label_matrix)), np.zeros(
        (2, len(feature_ids))
    )
    for _ in range(quality._ITERATIONS + 1):
        scores = 1 / (1 + (1 - prior) / prior * np.exp(-feature_matrix @ weights))
        gradient = (scores - targets) @ feature_matrix / len(
            feature_matrix
        ) + quality._PENALTY * weights
        velocity = quality._MOMENTUM * velocity - quality._STEP * gradient
        weights = weights + velocity

    expected = {
        text: score * bool(text.split())
        for text, score in zip(features_by_text, scores)
    }
    assert collect_sorted_rows(
        classify_quality(docs.repartition(5)), "doc_id", "quality"
    ) == [
        (doc_id, pytest.approx(expected[text], abs=1e-5))
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]


def test_predictions_match_held_out_labels(sample, model):
    docs, labels = sample
    predictions = classify_quality(docs, model).drop("quality").join(labels, "doc_id")
    keep_rate_by_label = dict(
        collect_sorted_rows(
            predictions.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCS,
            (1, generate_prose(1, 200_000)),
            (2, generate_prose(2, 200) + " BUY!!" * 200_000),
        ],
    )
    expected = [
        (None, True),
        (1, True),
        (2, False),
        (9001, False),
        (9002, False),
        (9003, False),
        *[(9004, True)] * 2,
    ]
    assert (
        collect_sorted_rows(classify_quality(docs, model), "doc_id", "kept") == expected
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 4
    assert drop_low_quality(docs, model, threshold=0).count() == len(expected)


def test_clean_documents_are_retained_with_or_without_duplicate_spam(spark):
    clean_docs = [(i, generate_prose(i, 3 + i)) for i in range(150)]
    assert drop_low_quality(documents(spark, clean_docs)).count() == 150
    spam_docs = [(1_000 + i, "BUY!! NOW!! " * 40) for i in range(600)]
    assert drop_low_quality(documents(spark, clean_docs + spam_docs)).count() == 150


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_or_null_training_data(spark, docs):
    assert collect_sorted_rows(classify_quality(documents(spark, docs))) == [
        (1, 0.0, False)
    ] * len(docs)


def test_model_trained_on_empty_corpus_returns_neutral_score(spark):
    untrained_model = train_quality_model(documents(spark, []))
    assert untrained_model.score(pa.array([b"Any text.", b""])).tolist() == [0.5, 0]
