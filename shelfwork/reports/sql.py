"""Reference implementations of the reports in DuckDB SQL, used by the tests to verify the Spark jobs."""

from shelfwork.reports.queries import DEFAULT_ASIN

# Shared CTEs: each category's ancestors (including itself), the product-category closure, and products per subtree.
HIERARCHY = """
WITH RECURSIVE above AS (
    SELECT category_id AS linked_id, category_id, parent_id, name, 0 AS distance, [category_id] AS seen FROM category
    UNION ALL
    SELECT linked_id, c.category_id, c.parent_id, c.name, distance + 1, list_append(seen, c.category_id)
    FROM above JOIN category c ON c.category_id = above.parent_id WHERE NOT list_contains(seen, c.category_id)),
closure AS (
    SELECT asin, linked_id, above.category_id, distance
    FROM product_category JOIN above ON linked_id = product_category.category_id),
products_under AS (
    SELECT category_id, asin, title, sales_rank, min(distance) AS distance
    FROM closure JOIN product USING (asin) GROUP BY ALL)
"""

BEST_AND_WORST_REVIEWS_ALL = """
SELECT asin, side, place::INT AS place, review_id, customer_id, review_date, rating, votes, helpful
FROM (
    SELECT *, 'best' AS side, row_number() OVER (
        PARTITION BY asin ORDER BY rating DESC NULLS FIRST, helpful DESC NULLS FIRST, review_id) AS place FROM review
    UNION ALL
    SELECT *, 'worst', row_number() OVER (
        PARTITION BY asin ORDER BY rating NULLS LAST, helpful DESC NULLS FIRST, review_id) FROM review)
WHERE place <= 5 AND asin IS NOT NULL
"""

BEST_AND_WORST_REVIEWS = f"""
SELECT row_number() OVER (ORDER BY side, lists.place)::INT AS place,
    review_id, asin, customer_id, review_date, rating, votes, helpful
FROM ({BEST_AND_WORST_REVIEWS_ALL}) lists WHERE asin = '{DEFAULT_ASIN}'
"""

BETTER_SELLING_SIMILAR_ALL = """
SELECT e.asin, similar_asin, row_number() OVER (PARTITION BY e.asin ORDER BY t.sales_rank, similar_asin)::INT AS place,
    t.title, t.sales_rank, s.sales_rank AS own_rank
FROM product_similar e JOIN product s ON s.asin = e.asin JOIN product t ON t.asin = similar_asin
WHERE t.sales_rank < s.sales_rank
"""

BETTER_SELLING_SIMILAR = f"""
SELECT place, similar_asin AS asin, title, sales_rank
FROM ({BETTER_SELLING_SIMILAR_ALL}) better WHERE better.asin = '{DEFAULT_ASIN}'
"""

DISTINCT_DATE_RATINGS = (
    "SELECT DISTINCT asin, review_date, rating FROM review WHERE asin IS NOT NULL"
)

RATING_TREND_ALL = f"""
SELECT asin, (row_number() OVER so_far)::INT AS place, review_date, rating,
    ((100 * sum(rating) OVER so_far // count(rating) OVER so_far)::BIGINT * 0.01)::DECIMAL(12, 2) AS running_avg
FROM ({DISTINCT_DATE_RATINGS})
WINDOW so_far AS (PARTITION BY asin ORDER BY review_date, rating NULLS LAST)
"""

RATING_TREND = f"SELECT place, review_date, running_avg FROM ({RATING_TREND_ALL}) WHERE asin = '{DEFAULT_ASIN}'"

REVIEW_BURSTS = """
SELECT DISTINCT asin, review_date,
    count(*) OVER (PARTITION BY asin, review_date) AS n_reviews,
    count(*) OVER (by_day RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n_prior,
    avg(rating) OVER (PARTITION BY asin, review_date) AS day_avg,
    avg(rating) OVER (by_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS earlier_avg
FROM review WHERE asin IS NOT NULL
WINDOW by_day AS (PARTITION BY asin ORDER BY review_date)
QUALIFY n_reviews >= 3 AND n_reviews > n_prior
"""

GROUP_MONTHLY_RATINGS = """
WITH dated AS (
    SELECT group_name, customer_id, rating, date_trunc('month', review_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY group_name, customer_id) AS first_month,
        avg(rating) OVER (PARTITION BY group_name ORDER BY month_start) AS running
    FROM review JOIN product USING (asin))
SELECT group_name, month_start, count(*) AS n_reviews, count(*) FILTER (rating <= 2) AS n_low_reviews,
    count(DISTINCT customer_id) AS n_reviewers,
    count(DISTINCT customer_id) FILTER (month_start = first_month) AS n_new_reviewers,
    avg(rating) AS avg_rating, max(running) AS running_avg
FROM dated GROUP BY ALL
"""

RANKED_PRODUCTS = (
    "SELECT asin, title, group_name, sales_rank FROM product WHERE sales_rank > 0"
)

RANK_PRODUCTS_IN_GROUP = f"""
SELECT asin, group_name, sales_rank, row_number() OVER (PARTITION BY group_name ORDER BY sales_rank, asin) AS place,
    count(*) OVER (PARTITION BY group_name) AS group_size
FROM ({RANKED_PRODUCTS})
"""

TOP_SELLERS_BY_GROUP = f"""
SELECT place::INT AS place, group_name, asin, title, sales_rank
FROM ({RANK_PRODUCTS_IN_GROUP}) JOIN (SELECT asin, title FROM product) USING (asin) WHERE place <= 10
"""

RATINGS_BY_RANK_DECILE = f"""
SELECT group_name, (1 + 10 * (place - 1) // group_size)::INT AS decile, count(DISTINCT asin) AS n_products,
    min(sales_rank) AS best_rank, max(sales_rank) AS worst_rank, count(*) FILTER (review_id IS NULL) AS n_unreviewed,
    count(review_id) AS n_reviews, avg(rating) AS avg_rating
FROM ({RANK_PRODUCTS_IN_GROUP}) LEFT JOIN review USING (asin) GROUP BY ALL
"""

HELPFUL_RATIOS = "SELECT *, helpful / votes AS ratio FROM review WHERE votes > 0"

POSITIVE_REVIEWS = "SELECT * FROM review WHERE rating > 3"

PRODUCT_HELPFULNESS = """
SELECT asin, count(*) FILTER (votes > 0) AS n_voted, avg(helpful / votes) FILTER (votes > 0) AS avg_helpful_ratio,
    count(*) FILTER (rating > 3) AS n_positive, avg(helpful) FILTER (rating > 3) AS mean_helpful
FROM product LEFT JOIN review USING (asin) GROUP BY asin
"""

MOST_HELPFUL_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY round(avg(ratio), 9) DESC NULLS FIRST, asin)::INT AS place,
    asin, title, round(avg(ratio), 9) AS avg_helpful_ratio
FROM ({HELPFUL_RATIOS}) JOIN product USING (asin) GROUP BY asin, title QUALIFY place <= 10
"""

CATEGORY_CLOSURE = f"{HIERARCHY} SELECT * FROM closure"

CATEGORY_PRODUCT_SCORES = f"""{HIERARCHY}
SELECT category_id, name, asin, linked_id, mean_helpful
FROM (SELECT asin, avg(helpful) AS mean_helpful FROM ({POSITIVE_REVIEWS}) GROUP BY ALL)
JOIN closure USING (asin) JOIN category USING (category_id)
"""

CATEGORY_HELPFULNESS = f"""
SELECT category_id, name, count(*) AS n_scores,
    trunc(avg(mean_helpful)::DECIMAL(28, 9), 2)::DECIMAL(12, 2) AS avg_helpful
FROM ({CATEGORY_PRODUCT_SCORES}) GROUP BY ALL
"""

MOST_HELPFUL_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY avg_helpful DESC NULLS FIRST, category_id)::INT AS place,
    name AS category, avg_helpful
FROM ({CATEGORY_HELPFULNESS}) QUALIFY place <= 5
"""

PRODUCT_BREADCRUMBS = f"""{HIERARCHY},
trails AS (
    SELECT linked_id, arg_max(category_id, distance) AS root_id, count(*)::INT AS depth,
        string_agg(format('|{{}}[{{}}]', name, category_id), '' ORDER BY distance DESC) AS breadcrumb
    FROM above GROUP BY linked_id
    HAVING bool_or(parent_id IS NULL OR parent_id NOT IN (SELECT category_id FROM category)))
SELECT asin, category_id, root_id, depth, breadcrumb FROM product_category JOIN trails ON linked_id = category_id
"""

CATEGORY_ROLLUP = f"""{HIERARCHY}
SELECT category_id, count(DISTINCT asin) FILTER (distance = 0) AS n_direct, count(DISTINCT asin) AS n_products,
    count(review_id) AS n_reviews, avg(rating) AS avg_rating, min(sales_rank) FILTER (sales_rank > 0) AS best_rank
FROM category LEFT JOIN products_under USING (category_id) LEFT JOIN review USING (asin) GROUP BY category_id
"""

TOP_SELLERS_BY_CATEGORY = f"""{HIERARCHY}
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY sales_rank, asin)::INT AS place,
    asin, title, sales_rank
FROM products_under WHERE sales_rank > 0 QUALIFY place <= 10
"""

REVIEWER_COUNTS = """
SELECT group_name, customer_id, count(*) AS n_reviews FROM review JOIN product USING (asin) GROUP BY ALL
"""

RANK_REVIEWERS_IN_GROUP = f"""
SELECT group_name,
    row_number() OVER (PARTITION BY group_name ORDER BY n_reviews DESC, customer_id NULLS LAST) AS place,
    customer_id, n_reviews
FROM ({REVIEWER_COUNTS})
"""

TOP_REVIEWERS_BY_GROUP = f"""
SELECT place::INT AS place, group_name, customer_id, n_reviews FROM ({RANK_REVIEWERS_IN_GROUP}) WHERE place <= 10
"""

TOP_REVIEWERS_BY_CATEGORY = f"""{HIERARCHY}
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, customer_id NULLS LAST)::INT AS place,
    customer_id, count(*) AS n_reviews
FROM products_under JOIN review USING (asin) GROUP BY category_id, customer_id QUALIFY place <= 10
"""

REVIEWER_PROFILES = f"""
WITH main AS (
    SELECT customer_id, first(group_name ORDER BY n_reviews DESC, group_name) AS main_group
    FROM ({REVIEWER_COUNTS}) GROUP BY customer_id)
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
    min(review_date) AS first_date, max(review_date) AS last_date, avg(rating) AS avg_rating,
    avg(helpful / votes) FILTER (votes > 0) AS avg_helpful_ratio, main_group
FROM review LEFT JOIN main USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL
"""
