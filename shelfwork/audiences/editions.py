"""Detect products with identical review sets, such as editions of the same work."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

_REVIEW_KEY_COLUMNS = ("customer_id", "review_date", "rating")
_FINGERPRINT_COLUMNS = ("n_shared", "hash_1", "hash_2")


def shared_review_editions(review: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Return products with the same set of (customer, date, rating) triples as another, labeled by ``family``.

    Sets are compared by size and an order-independent 128-bit fingerprint that supports partial aggregation.
    This avoids collecting any set in a single task or comparing the products of a family pairwise.
    """
    # xxhash64 skips nulls, so precede each value with a null flag.
    hash_args = ", ".join(f"isnull({name}), {name}" for name in _REVIEW_KEY_COLUMNS)
    fingerprints = materialize(
        review.filter("asin IS NOT NULL")
        .select("asin", *_REVIEW_KEY_COLUMNS)
        .distinct()
        .groupBy("asin")
        .agg(
            expr("count(*) AS n_shared"),
            expr(f"bit_xor(xxhash64(1, {hash_args})) AS hash_1"),
            expr(f"bit_xor(xxhash64(2, {hash_args})) AS hash_2"),
        )
        .filter(f"n_shared >= {min_reviews}")
    )
    families = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        expr("min(asin) AS family"), expr("count(*) AS family_size")
    )
    members = spread_join(
        fingerprints,
        families.filter("family_size > 1"),
        _FINGERPRINT_COLUMNS,
        by="asin",
    )
    return members.select("asin", "family", "family_size", "n_shared")
