"""Reports over the category hierarchy. A product is *under* a category if it links to it or to a descendant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfwork.functions.reviews import (
    RATING_TOTALS,
    mean_rating,
    rating_totals,
    summed_rating_totals,
)
from shelfwork.operators.hierarchy import (
    build_ancestor_paths,
    expand_to_ancestors,
    with_ancestor_path,
)
from shelfwork.operators.joins import spread_join
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.scratch import materialize
from shelfwork.reports.sellers import SALES_RANK_ORDER, ranked_products


def category_closure(links: DataFrame, category: DataFrame) -> DataFrame:
    """Expand each link to one row for its own category (``linked_id``) and one per ancestor, with the ``distance``."""
    other_cols = [name for name in links.columns if name != "category_id"]
    expanded = with_ancestor_path(links, category, by="asin").selectExpr(
        *other_cols,
        "category_id AS linked_id",
        "posexplode(path) AS (distance, category_id)",
    )
    return expanded.select(*other_cols, "linked_id", "category_id", "distance")


def categories_per_product(
    product_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Collect the distinct known categories each asin is directly ``linked`` to, and all those it is ``under``.

    Array sizes are bounded by the hierarchy rather than the catalog, and one row is shuffled instead of a dozen.
    """
    by_product = with_ancestor_path(product_category, category, by="asin").groupBy(
        "asin"
    )
    return by_product.agg(
        expr("collect_set(category_id) AS linked"),
        expr("array_distinct(flatten(collect_set(path))) AS under"),
    )


def product_breadcrumbs(product_category: DataFrame, category: DataFrame) -> DataFrame:
    """Return each link's full path from the root in dump format, e.g. ``|Shop[1]|Maps[8]``."""
    breadcrumbs = materialize(category_breadcrumbs(category))
    return spread_join(product_category, breadcrumbs, "category_id", by="asin").select(
        "asin", *breadcrumbs.columns
    )


def category_breadcrumbs(category: DataFrame, *path_aggs: Column) -> DataFrame:
    """Return each rooted category's ``root_id``, ``depth`` and ``breadcrumb``, plus ``path_aggs`` over its path."""
    nodes = (
        build_ancestor_paths(category)
        .filter("rooted")
        .selectExpr("category_id", "posexplode(path) AS (distance, step_id)")
    )
    segments = category.selectExpr(
        "*", "concat('|', name, '[', category_id, ']') AS crumb"
    )
    return (
        spread_join(
            nodes,
            segments.withColumnRenamed("category_id", "step_id"),
            "step_id",
            by="category_id",
        )
        .groupBy("category_id")
        .agg(
            expr("max_by(step_id, distance) AS root_id"),
            expr("int(count(*)) AS depth"),
            expr(
                "array_join(sort_array(collect_list(struct(distance, crumb)), false).crumb, '') AS breadcrumb"
            ),
            *path_aggs,
        )
    )


def category_rollup(
    category: DataFrame,
    product_category: DataFrame,
    product: DataFrame,
    review: DataFrame,
) -> DataFrame:
    """Roll up product counts, review count, mean rating and best sales rank over the products under each category."""
    products = (
        categories_per_product(product_category, category)
        .join(product.select("asin", "sales_rank"), "asin")
        .join(review.groupBy("asin").agg(*rating_totals()), "asin", "left")
    )
    totals = (
        products.selectExpr(
            "explode(under) AS category_id", "linked", "sales_rank", *RATING_TOTALS
        )
        .groupBy("category_id")
        .agg(
            expr("count_if(array_contains(linked, category_id)) AS n_direct"),
            expr("count(*) AS n_products"),
            expr("min(if(sales_rank > 0, sales_rank, NULL)) AS best_rank"),
            *summed_rating_totals(),
        )
    )
    count_cols = ["n_direct", "n_products", "n_reviews"]
    all_categories = category.join(totals, "category_id", "left").fillna(0, count_cols)
    return all_categories.select("category_id", *count_cols, mean_rating(), "best_rank")


def top_sellers_by_category(
    category: DataFrame, product_category: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` best-selling products under each category.

    A product outside the top ``k`` of its linked category cannot be in the top ``k`` of any ancestor, so only
    ``k`` products per linked category are expanded to ancestors.
    """
    linked = product_category.distinct().join(
        ranked_products(product).drop("group_name"), "asin"
    )
    candidates = top_k_per_group(linked, ["category_id"], SALES_RANK_ORDER, k).drop(
        "place"
    )
    ranked = top_k_per_group(
        expand_to_ancestors(candidates, category).distinct(),
        ["category_id"],
        SALES_RANK_ORDER,
        k,
    )
    return ranked.select("category_id", "place", "asin", "title", "sales_rank")
