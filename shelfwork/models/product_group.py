"""Classify products into groups based on the words in their titles.

The model is naive Bayes, stored as a table of (word, group) counts. Scoring uses a join, so there is no limit on
the vocabulary size or the number of groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
)

from shelfwork.functions.numeric import SCORE_PLACES
from shelfwork.models.holdout import HELD_OUT
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

# Additive smoothing: the total pseudo-count per group, split across the vocabulary to avoid zero probabilities.
SMOOTHING_WORDS = 100


def classify_product_group(
    product: DataFrame, holdout_condition: str = HELD_OUT
) -> DataFrame:
    """Return each product's actual and predicted group, training on the products that are not held out.

    Candidates are the groups whose training titles share a word with the product's title. If there are none,
    the prediction falls back to the most common group.
    """
    products = product.selectExpr(
        "asin", f"{holdout_condition} AS held_out", "group_name", "title"
    )
    title_words = array_distinct(
        regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    words = products.withColumn("word", explode(title_words))
    word_counts = materialize(
        words.filter("NOT held_out").groupBy("word", "group_name").count()
    )
    vocabulary = materialize(word_counts.select("word").distinct())
    group_stats = materialize(
        products.filter("NOT held_out")
        .groupBy("group_name")
        .agg(count("*").alias("n_products"), F.sum(size(title_words)).alias("n_words"))
    )
    most_common_group = group_stats.selectExpr(
        "min(struct(-n_products, group_name)).group_name"
    ).first()[0]

    # Each in-vocabulary title word contributes the group's log-likelihood for an unseen word (`cost`).
    # Words that occur in the group's training titles then add a correction (`payback`).
    pseudo_count = SMOOTHING_WORDS / max(vocabulary.count(), 1)
    weights = spread_join(word_counts, group_stats, "group_name", by="word").selectExpr(
        "word",
        "group_name AS candidate",
        "ln(n_products) AS prior",
        f"ln({pseudo_count}D / (n_words + {SMOOTHING_WORDS})) AS cost",
        f"log1p(count / {pseudo_count}D) AS payback",
    )
    known_words = materialize(
        spread_join(
            words.select("asin", "word"), vocabulary, "word", "left_semi", by="asin"
        )
    )
    score = f"round(prior + count * cost + payback, {SCORE_PLACES})"
    predictions = (
        spread_join(known_words, materialize(weights), "word", by="asin")
        .groupBy("asin", "candidate", "prior", "cost")
        .agg(F.sum("payback").alias("payback"))
        .join(known_words.groupBy("asin").count(), "asin")
        .groupBy("asin")
        .agg(expr(f"min(struct(-{score}, candidate)).candidate AS predicted_group"))
    )
    predicted_group = coalesce("predicted_group", lit(most_common_group))
    return (
        products.drop("title")
        .join(predictions, "asin", "left")
        .withColumn("predicted_group", predicted_group)
    )
