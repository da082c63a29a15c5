"""Shared SQL predicates and aggregate expressions for review statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

IS_LOW = "rating <= 2"
IS_POSITIVE = "rating > 3"
IS_ON_SCALE = "rating BETWEEN 1 AND 5"
IS_VOTED = "votes > 0"
HELPFUL_RATIO = f"if({IS_VOTED}, helpful / votes, NULL)"

RATING_TOTALS = ("n_reviews", "n_low_reviews", "n_rated", "rating_sum")

# SELECT list that merges partial rating totals and computes the average rating.
MERGED_RATING_TOTALS = ", ".join(
    [
        *(f"sum({name}) AS {name}" for name in RATING_TOTALS),
        "try_divide(sum(rating_sum), sum(n_rated)) AS avg_rating",
    ]
)


def rating_totals(weight: str = "1") -> list[Column]:
    """Return additive review aggregates, named as in ``RATING_TOTALS``.

    A row with a ``weight`` of -1 retracts a previously counted review.
    """
    return [
        expr(f"sum({weight}) AS n_reviews"),
        expr(f"sum(if({IS_LOW}, {weight}, 0)) AS n_low_reviews"),
        expr(f"sum(if(rating IS NULL, 0, {weight})) AS n_rated"),
        expr(f"sum(coalesce(bigint(rating), 0) * {weight}) AS rating_sum"),
    ]


def summed_rating_totals() -> list[Column]:
    """Return aggregates that sum partial ``rating_totals``, defaulting to 0 for empty or all-null input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in RATING_TOTALS]


def mean_rating(name: str = "avg_rating") -> Column:
    """Return the mean rating from the ``rating_totals`` columns, or null if there are no rated reviews."""
    return expr(f"try_divide(rating_sum, n_rated) AS {name}")
