"""Cluster customers by review count, average rating and helpfulness."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, ln

from shelfwork.functions.reviews import HELPFUL_RATIO
from shelfwork.operators.scratch import materialize_and_measure

MAX_ITERATIONS = 60

# Training stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def segment_customers(
    review: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``segment`` to each customer who has both a mean rating and a mean helpful ratio."""
    profiles = review.groupBy("customer_id").agg(
        expr("count(*) AS n_reviews"),
        expr("avg(rating) AS avg_rating"),
        expr(f"avg({HELPFUL_RATIO}) AS avg_helpful_ratio"),
    )
    profiles, n_customers = materialize_and_measure(profiles.dropna(), "count(*)")
    if n_customers < 2:
        return profiles.withColumn("segment", lit(0))

    assembler = VectorAssembler(
        inputCols=["log_reviews", "avg_rating", "avg_helpful_ratio"], outputCol="traits"
    )
    vectors = assembler.transform(profiles.withColumn("log_reviews", ln("n_reviews")))
    scaled = (
        StandardScaler(withMean=True, inputCol="traits", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    kmeans = KMeans(
        k=n_segments,
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
    )
    return kmeans.fit(scaled).transform(scaled).select(*profiles.columns, "segment")
