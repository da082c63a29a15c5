"""Recommend similar products for products with no outgoing edges.

A product's features (the ``member`` column) are its categories, its reviewers, the similar lists that contain it, its
group and the catalog. The model generates an edge in one of two ways: a product reciprocates an incoming edge, or it
samples one of its features and then another product with that feature, weighted by popularity. Expectation-maximisation
estimates the rate of each from the training edges. Features share one rate per ``band``, which combines the feature
type with the log2 bucket of its product count.

A candidate's score is its expected edge count: either the sum over reciprocation and all narrow features, or the value
from the best broad feature, whichever is greater. Each broad feature therefore only needs to contribute its most
popular products, and the exact top k over the whole catalog takes work linear in the number of product-feature pairs.

In intermediate results, ``asin``, ``owner`` (the source of an edge) and ``member`` are integer ids. Product ids are
assigned in ASIN order, so they break ties the same way as ASINs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    map_from_arrays,
)

from shelfwork.audiences.overlap import PAIR, intersect_member_sets
from shelfwork.models.holdout import HELD_OUT
from shelfwork.operators.grouping import with_key_totals
from shelfwork.operators.joins import (
    repartition_with_salt,
    partition_count,
    spread_join,
)
from shelfwork.operators.numbering import number_keys
from shelfwork.operators.ranking import top_k_per_group, union_all
from shelfwork.operators.scratch import materialize

# A product's popularity is its in-degree in the training edges plus this smoothing constant.
BASE_POPULARITY = 4

# A feature is narrow if at most this many products share it, and broad otherwise.
NARROW_BREADTH = 32

# Prior for each edge rate, weighted as one observation.
PRIOR_RATE = 0.1

ITERATIONS = 3

_LISTING_BACK = "back"


def suggest_similar_products(
    product: DataFrame,
    product_similar: DataFrame,
    product_category: DataFrame,
    review: DataFrame,
    k: int = 5,
    holdout_condition: str = HELD_OUT,
) -> DataFrame:
    """Return ``k`` suggestions for each product without outgoing edges, treating held-out products as having none."""
    item_ids = number_keys(product, "asin", "item")
    edges = _visible_edges(
        product_similar, item_ids, product.filter(f"NOT ({holdout_condition})")
    )
    products = materialize(
        item_ids.selectExpr("asin AS name", "item AS asin")
        .join(edges.groupBy("asin").count(), "asin", "left")
        .join(
            edges.selectExpr("owner AS asin", "true AS lists").distinct(),
            "asin",
            "left",
        )
        .selectExpr(
            "asin",
            "name",
            f"coalesce(count, 0) + {BASE_POPULARITY} popularity",
            "lists IS TRUE lists",
        )
    )
    edges = _with_endpoint_stats(edges, products)
    members = _shared_features(edges, products, product, product_category, review)

    candidates = _picks(members, edges, _estimate_edge_rates(edges, members), k)
    candidates, keys = repartition_with_salt(
        candidates,
        "owner",
        by="asin",
        keys_like=members.filter("NOT lists").selectExpr("asin AS owner"),
    )
    # Decimal sums are order-independent, so floating-point noise cannot reorder tied products.
    narrow_score = (
        "double(sum(if(is_narrow, cast(rate * popularity AS decimal(27, 15)), NULL)))"
    )
    score = expr(
        f"greatest({narrow_score}, max(if(is_narrow, NULL, rate * popularity))) AS score"
    )
    ranked = top_k_per_group(
        candidates.groupBy(*keys, "asin").agg(score),
        ["owner"],
        [desc("score"), "asin"],
        k,
    )
    ranked = (
        ranked.selectExpr("owner AS item", "place", "asin AS target", "score")
        .join(item_ids, "item")
        .drop("item")
    )
    suggestions = spread_join(
        materialize(ranked),
        item_ids.toDF("similar_asin", "target"),
        "target",
        by="asin",
    )
    return suggestions.select("asin", "place", "similar_asin", "score")


def _visible_edges(
    product_similar: DataFrame, item_ids: DataFrame, train_products: DataFrame
) -> DataFrame:
    """Return the distinct ``(owner, asin)`` edges from ``train_products`` to other known products, as integer ids."""
    raw_edges = product_similar.filter("asin != similar_asin")
    source_ids = materialize(
        item_ids.join(train_products, "asin", "left_semi").toDF("asin", "owner")
    )
    edges = spread_join(raw_edges, source_ids, "asin", by="similar_asin")
    edges = spread_join(
        edges,
        item_ids.toDF("similar_asin", "item"),
        "similar_asin",
        by="owner",
        keys_like=raw_edges,
    )
    return materialize(edges.selectExpr("owner", "item AS asin").distinct())


def _shared_features(
    edges: DataFrame,
    products: DataFrame,
    product: DataFrame,
    product_category: DataFrame,
    review: DataFrame,
) -> DataFrame:
    """Return known products' shared features with ``breadth`` (count), ``mass`` (total popularity) and ``band``."""
    features_by_type = {
        "reviewer": review.select("asin", "customer_id"),
        "category": product_category.select("asin", "category_id"),
        "group": product.select("asin", "group_name"),
        "catalog": product.select("asin", lit("")),
    }
    labelled = (
        df.toDF("name", "member").selectExpr(
            "name", f"concat('{feature_type} ', member) AS label"
        )
        for feature_type, df in features_by_type.items()
    )
    labelled = union_all(*labelled).dropna()
    features = spread_join(labelled, products, "name", by="label").select(
        "asin", "popularity", "lists", "label"
    )
    features = features.union(
        edges.selectExpr("asin", "popularity", "lists", "concat('list ', owner)")
    )
    labels = labelled.select("label").union(edges.selectExpr("concat('list ', owner)"))
    members = with_key_totals(
        features,
        "label",
        "member",
        keys_like=labels,
        breadth="count(*)",
        mass="sum(popularity)",
    )
    band = "concat(substring_index(label, ' ', 1), ' ', length(bin(breadth))) AS band"
    return materialize(
        members.filter("breadth > 1").selectExpr("*", band).drop("label"),
        compression="zstd",
    )


def _with_endpoint_stats(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``owner_popularity`` and the target's ``popularity`` and ``lists`` (has outgoing edges) to each edge."""
    joined = spread_join(
        edges,
        products.selectExpr("asin owner", "popularity owner_popularity"),
        "owner",
        by="asin",
    )
    return materialize(
        spread_join(joined, products.drop("name"), "asin", by="owner", keys_like=edges)
    )


def _estimate_edge_rates(edges: DataFrame, members: DataFrame) -> Column:
    """Map each band and ``_LISTING_BACK`` to its expected edges per trial, among products with outgoing edges."""
    trials = members.select("band", "lists").union(
        edges.select(lit(_LISTING_BACK), "lists")
    )
    n_trials = {_LISTING_BACK: 0} | dict(
        trials.groupBy("band").agg(count_if("lists")).collect()
    )

    def build_rate_map(edge_counts: dict[str, float]) -> Column:
        # Round so that summation order does not affect the scores.
        rates = [
            (round(edge_counts.get(band, 0), 3) + PRIOR_RATE) / (count + 1)
            for band, count in n_trials.items()
        ]
        return map_from_arrays(lit(list(n_trials)), lit(rates))

    attributions = materialize(_edge_attributions(edges, members))
    rates = build_rate_map(
        dict(attributions.select(inline("ways")).groupBy("band").count().collect())
    )
    for _ in range(ITERATIONS):
        total = aggregate(
            "ways", lit(0.0), lambda acc, x: acc + rates[x.band] * x.share
        )
        exploded = attributions.withColumn("total", total).select(
            "total", inline("ways")
        )
        responsibility = rates[col("band")] * col("share") / col("total")
        rates = build_rate_map(
            dict(exploded.groupBy("band").agg(F.sum(responsibility)).collect())
        )
    return rates


def _edge_attributions(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return each edge's possible (band, share) attributions as ``ways``, excluding the edge itself from popularity."""
    shared = intersect_member_sets(
        edges.select("owner", "asin").toDF(*PAIR),
        members.select("asin", "member", "band", "mass"),
    )
    shared = materialize(
        shared.selectExpr("asin_a AS owner", "asin_b AS asin", "band", "mass"),
        compression="zstd",
    )
    feature_shares = (
        spread_join(shared, edges, ["owner", "asin"], by=["band", "mass"])
        .groupBy("owner", "asin", "band")
        .agg(expr("sum((popularity - 1) / (mass - 1 - owner_popularity)) AS share"))
    )
    reciprocal = edges.join(
        edges.selectExpr("asin AS owner", "owner AS asin"),
        ["owner", "asin"],
        "left_semi",
    )
    attributions = feature_shares.union(
        reciprocal.select("owner", "asin", lit(_LISTING_BACK), lit(1.0))
    )
    return (
        attributions.groupBy("owner", "asin")
        .agg(expr("collect_list(struct(band, share)) AS ways"))
        .select("ways")
    )


def _picks(members: DataFrame, edges: DataFrame, rates: Column, k: int) -> DataFrame:
    """Generate all top-``k`` candidates for products without outgoing edges, weighted by ``rate * popularity``."""
    narrow = members.filter(f"breadth <= {NARROW_BREADTH}").repartition(
        partition_count(members), "member"
    )
    narrow = narrow.groupBy("member", "band", "mass").agg(
        expr("collect_list(struct(asin, popularity, lists)) held")
    )
    narrow = (
        narrow.selectExpr("*", "inline(held)")
        .filter("NOT lists")
        .selectExpr("*", "explode(held) AS offer")
    )

    broad = members.filter(f"breadth > {NARROW_BREADTH}")
    top_products = top_k_per_group(
        broad, ["member"], [desc("popularity"), "asin"], k + 1
    )
    top_products = materialize(
        top_products.selectExpr("member", "struct(asin, popularity) AS offer")
    )
    broad = spread_join(broad.filter("NOT lists"), top_products, "member", by="asin")

    rate = rates[col("band")] / expr("mass - popularity")
    narrow, broad = (
        pairs.filter("asin != offer.asin").select(
            "asin", rate, lit(is_narrow), "offer.asin", "offer.popularity"
        )
        for pairs, is_narrow in ((narrow, True), (broad, False))
    )
    reciprocal = edges.filter("NOT lists").select(
        "asin", rates[_LISTING_BACK], lit(True), "owner", lit(1)
    )
    columns = ("owner", "rate", "is_narrow", "asin", "popularity")
    return union_all(
        *(candidates.toDF(*columns) for candidates in (narrow, broad, reciprocal))
    )
