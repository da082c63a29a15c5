"""Sales rank reports. A lower sales rank is better."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfwork.functions.reviews import mean_rating, rating_totals, summed_rating_totals
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.ranking import top_k, top_k_per_group
from shelfwork.operators.scratch import materialize_and_measure

SALES_RANK_ORDER = ("sales_rank", "asin")


def ranked_products(product: DataFrame) -> DataFrame:
    """Return products with a positive sales rank. A rank of 0 is treated as unranked."""
    return product.filter("sales_rank > 0").select(
        "asin", "title", "group_name", "sales_rank"
    )


def top_sellers_by_group(product: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best-selling products in each product group."""
    top_sellers = top_k_per_group(
        ranked_products(product), ["group_name"], SALES_RANK_ORDER, k
    )
    return top_sellers.select("place", "group_name", "asin", "title", "sales_rank")


def rank_in_group(product: DataFrame) -> DataFrame:
    """Compute each ranked product's exact ``place`` among the ``group_size`` ranked products in its group."""
    return number_rows(
        ranked_products(product).drop("title"),
        ["group_name"],
        SALES_RANK_ORDER,
        size="group_size",
    )


def ratings_by_rank_decile(product: DataFrame, review: DataFrame) -> DataFrame:
    """Compute review count and mean rating per group and sales rank decile. Decile 1 holds the best sellers."""
    deciles = (
        rank_in_group(product)
        .join(review.groupBy("asin").agg(*rating_totals()), "asin", "left")
        .groupBy(
            "group_name", expr("int(1 + 10 * (place - 1) div group_size) AS decile")
        )
        .agg(
            expr("count(*) AS n_products"),
            expr("min(sales_rank) AS best_rank"),
            expr("max(sales_rank) AS worst_rank"),
            expr("count_if(n_reviews IS NULL) AS n_unreviewed"),
            *summed_rating_totals(),
        )
    )
    return deciles.select(
        "group_name",
        "decile",
        "n_products",
        "best_rank",
        "worst_rank",
        "n_unreviewed",
        "n_reviews",
        mean_rating(),
    )


def better_ranked_pairs(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Return similarity edges whose target strictly outranks their source. Here a rank of 0 counts as the best."""
    with_rank = product.filter("sales_rank IS NOT NULL")
    sources = with_rank.selectExpr("asin", "sales_rank AS own_rank")
    targets = with_rank.selectExpr("asin AS similar_asin", "title", "sales_rank")
    edges = spread_join(product_similar, sources, "asin", by="similar_asin")
    edges = spread_join(
        edges, targets, "similar_asin", by="asin", keys_like=product_similar
    )
    return edges.filter("sales_rank < own_rank").select(
        "asin", "similar_asin", "title", "sales_rank", "own_rank"
    )


def better_selling_similar_all(
    product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Rank the better-selling similar products of every product, best first."""
    ranked = number_rows(
        better_ranked_pairs(product, product_similar),
        ["asin"],
        ["sales_rank", "similar_asin"],
    )
    return ranked.selectExpr(
        "asin", "similar_asin", "int(place) AS place", "title", "sales_rank", "own_rank"
    )


def better_selling_similar(
    product: DataFrame, product_similar: DataFrame, asin: str
) -> DataFrame:
    """Rank the better-selling similar products of a single product, best first."""
    source = product.filter(col("asin") == asin).selectExpr(
        "asin", "sales_rank AS own_rank"
    )
    edges = product_similar.join(source, "asin").selectExpr(
        "similar_asin AS asin", "own_rank"
    )
    # Materialize the edges so Spark knows they are small and avoids shuffling the product table.
    targets, n_targets = materialize_and_measure(edges, "count(*)")
    better_sellers = (
        product.join(targets, "asin")
        .filter("sales_rank < own_rank")
        .select("asin", "title", "sales_rank")
    )
    return top_k(better_sellers, SALES_RANK_ORDER, n_targets).select(
        "place", *better_sellers.columns
    )
