"""Predict a numeric review label as a global mean plus one effect per categorical feature.

These are the baseline estimates of Koren, "Factorization Meets the Neighborhood" (2008). Unseen feature values
have zero effect, so predictions for new customers and products rely on the remaining features.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfwork.functions.reviews import IS_ON_SCALE
from shelfwork.models.holdout import CUTOFF
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize
from shelfwork.reports.helpfulness import helpful_ratios

# Shrinkage per feature: the review count at which an effect is shrunk to half of its observed size.
RATING_SHRINKAGE = {"asin": 3, "customer_id": 3}
HELPFULNESS_SHRINKAGE = {"rating": 10, "customer_id": 5, "asin": 100}


@dataclass(frozen=True)
class AdditiveModel:
    """A global ``mean`` and one lookup table per feature that maps each value to its ``effect``."""

    mean: float
    effects: Mapping[str, DataFrame]

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return ``reviews`` with an added ``predicted`` column."""
        scored = reviews.withColumn("predicted", lit(self.mean))
        for feature, effects in self.effects.items():
            scored = spread_join(
                scored, effects, feature, "left", by="review_id", keys_like=reviews
            )
            scored = scored.selectExpr(
                *reviews.columns, "predicted + coalesce(effect, 0) AS predicted"
            )
        return scored


def fit_additive(
    reviews: DataFrame,
    label: str,
    shrinkage: Mapping[str, float],
    prior: float,
    n_passes: int = 2,
) -> AdditiveModel:
    """Fit each feature in turn to the residuals of the others (backfitting).

    ``prior`` is used as the mean if there is no training data.
    """
    mean = reviews.selectExpr(f"coalesce(avg({label}), {prior}D)").first()[0]
    effects: dict[str, DataFrame] = {}
    for feature, penalty in n_passes * list(shrinkage.items()):
        previous_effects = effects.pop(feature, None)
        grouped = (
            AdditiveModel(mean, effects)
            .predict(reviews)
            .filter(f"{feature} IS NOT NULL")
            .groupBy(feature)
        )
        fitted = grouped.agg(
            expr(f"sum({label} - predicted) / (count(*) + {penalty}) AS effect")
        )
        effects[feature] = materialize(fitted, replacing=previous_effects)
    return AdditiveModel(mean, effects)


def predict_ratings(review: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Train on reviews before ``cutoff`` and return actual and predicted ratings for those on or after it."""
    return _predict_from_cutoff(
        review.filter(IS_ON_SCALE), "rating", (1, 5), RATING_SHRINKAGE, cutoff
    )


def predict_helpfulness(review: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return actual and predicted helpful ratios for reviews on or after ``cutoff``.

    A review's own votes are not used in its prediction.
    """
    valid_reviews = helpful_ratios(review.filter("helpful BETWEEN 0 AND votes"))
    return _predict_from_cutoff(
        valid_reviews, "ratio", (0, 1), HELPFULNESS_SHRINKAGE, cutoff
    )


def _predict_from_cutoff(
    reviews: DataFrame,
    label: str,
    bounds: tuple[int, int],
    shrinkage: Mapping[str, float],
    cutoff: date,
) -> DataFrame:
    low, high = bounds
    is_train = col("review_date") < cutoff
    model = fit_additive(
        reviews.filter(is_train), label, shrinkage, prior=(low + high) / 2
    )
    scored = model.predict(reviews.filter(~is_train))
    return scored.selectExpr(
        "review_id", label, f"least(greatest(predicted, {low}), {high}) AS predicted"
    )
