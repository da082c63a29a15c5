"""DuckDB reference queries that the tests compare the Spark maintenance jobs against."""

from shelfwork.reports.sql import HIERARCHY

CHECK_CONSTRAINTS = """
WITH p AS (FROM product UNION ALL BY NAME FROM product_feed),
r AS (FROM review UNION ALL BY NAME FROM review_feed),
asins AS (SELECT asin FROM p WHERE asin IS NOT NULL)
SELECT 'product' AS table_name, 'asin' AS column_name, 'primary_key' AS rule_name,
    count(*) - count(DISTINCT asin) AS n_violations FROM p
UNION ALL SELECT 'product', 'title', 'not_null', count(*) - count(title) FROM p
UNION ALL SELECT 'product', 'group_name', 'not_null', count(*) - count(group_name) FROM p
UNION ALL SELECT 'product', 'asin', 'max_length', count(*) FROM p WHERE len(asin) > 20
UNION ALL SELECT 'product', 'group_name', 'max_length', count(*) FROM p WHERE len(group_name) > 50
UNION ALL SELECT 'category', 'category_id', 'primary_key', count(*) - count(DISTINCT category_id) FROM category
UNION ALL SELECT 'category', 'name', 'not_null', count(*) - count(name) FROM category
UNION ALL SELECT 'category', 'parent_id', 'foreign_key', count(parent_id)
    FROM category WHERE parent_id NOT IN (SELECT category_id FROM category)
UNION ALL SELECT 'review', 'review_id', 'primary_key', count(*) - count(DISTINCT review_id) FROM r
UNION ALL SELECT 'review', 'review_date', 'not_null', count(*) - count(review_date) FROM r
UNION ALL SELECT 'review', 'asin', 'max_length', count(*) FROM r WHERE len(asin) > 20
UNION ALL SELECT 'review', 'customer_id', 'max_length', count(*) FROM r WHERE len(customer_id) > 20
UNION ALL SELECT 'review', 'asin', 'foreign_key', count(asin) FROM r WHERE asin NOT IN (FROM asins)
UNION ALL SELECT 'product_category', '*', 'primary_key', count(*) - count(DISTINCT (asin, category_id))
    FROM product_category
UNION ALL SELECT 'product_category', 'asin', 'max_length', count(*) FROM product_category WHERE len(asin) > 20
UNION ALL SELECT 'product_category', 'asin', 'foreign_key', count(*)
    FROM product_category WHERE asin NOT IN (FROM asins)
UNION ALL SELECT 'product_category', 'category_id', 'foreign_key', count(*)
    FROM product_category ANTI JOIN category USING (category_id)
UNION ALL SELECT 'product_similar', '*', 'primary_key', count(*) - count(DISTINCT (asin, similar_asin))
    FROM product_similar
UNION ALL SELECT 'product_similar', '*', 'no_self_edge', count(*) FROM product_similar WHERE asin = similar_asin
UNION ALL SELECT 'product_similar', 'asin', 'max_length', count(*) FROM product_similar WHERE len(asin) > 20
UNION ALL SELECT 'product_similar', 'similar_asin', 'max_length', count(*)
    FROM product_similar WHERE len(similar_asin) > 20
UNION ALL SELECT 'product_similar', 'asin', 'foreign_key', count(*) FROM product_similar WHERE asin NOT IN (FROM asins)
UNION ALL SELECT 'product_similar', 'similar_asin', 'foreign_key', count(*)
    FROM product_similar WHERE similar_asin NOT IN (FROM asins)
"""

UPSERT_PRODUCTS = """
WITH latest AS (
    SELECT DISTINCT ON (asin) asin, title, group_name, sales_rank FROM product_feed
    WHERE title IS NOT NULL AND len(asin) <= 20 AND len(group_name) <= 50 ORDER BY event_time DESC, event_id DESC)
SELECT product_id, asin, title, group_name, sales_rank, 'kept' AS action FROM product ANTI JOIN latest USING (asin)
UNION ALL SELECT product_id, latest.*, 'updated' FROM latest JOIN product USING (asin)
UNION ALL SELECT (SELECT coalesce(max(product_id), 0) FROM product) + row_number() OVER (ORDER BY asin), *, 'inserted'
FROM latest ANTI JOIN product USING (asin)
"""

UPSERT_REVIEWS = """
WITH latest AS (
    SELECT DISTINCT ON (review_id) review_id, asin, customer_id, review_date, rating, votes, helpful FROM review_feed
    WHERE review_date IS NOT NULL AND coalesce(len(customer_id), 0) <= 20
        AND (asin IS NULL OR asin IN (SELECT asin FROM product))
    ORDER BY event_time DESC, event_id DESC)
SELECT *, 'kept' AS action FROM review ANTI JOIN latest USING (review_id)
UNION ALL SELECT *, if(review_id IN (SELECT review_id FROM review), 'updated', 'inserted') FROM latest
"""

CASCADE_DELETE_PRODUCTS = """
SELECT asin, product_id,
    (SELECT count(*) FROM review WHERE asin = p.asin) AS n_reviews,
    (SELECT count(*) FROM product_category WHERE asin = p.asin) AS n_links,
    (SELECT count(*) FROM product_similar WHERE asin = p.asin) AS n_edges_out,
    (SELECT count(*) FROM product_similar WHERE similar_asin = p.asin) AS n_edges_in
FROM product p SEMI JOIN removal_request USING (asin)
"""

CASCADE_DELETE_CATEGORIES = f"""{HIERARCHY}
SELECT *, EXISTS (FROM removal_request WHERE category_id = c.category_id) AS requested,
    (SELECT count(*) FROM product_category WHERE category_id = c.category_id) AS n_links
FROM category c WHERE category_id IN (SELECT linked_id FROM above SEMI JOIN removal_request USING (category_id))
"""

REFRESH_PRODUCT_STATS = """
SELECT asin, (SELECT count(*) FROM product_category WHERE asin = p.asin) AS n_categories,
    count(review_id) AS n_reviews, count(*) FILTER (rating <= 2) AS n_low_reviews, avg(rating) AS avg_rating
FROM product p LEFT JOIN review USING (asin) GROUP BY asin
"""

COLLAPSE_REPEATED_REVIEWS = """
SELECT min(review_id) AS review_id, * EXCLUDE (review_id), count(*) AS n_copies FROM review GROUP BY ALL
"""

PUBLISH_REVIEWS_WITH_PRODUCT = """
SELECT review.*, title, group_name, sales_rank, year(review_date)::INT AS review_year
FROM review JOIN product USING (asin)
"""

REPAIR_CATALOG = """
WITH RECURSIVE lost(category_id) AS (
    SELECT category_id FROM category WHERE parent_id NOT IN (SELECT category_id FROM category)
    UNION SELECT category.category_id FROM category JOIN lost ON parent_id = lost.category_id),
categories AS (SELECT category_id FROM category ANTI JOIN lost USING (category_id)),
asins AS (SELECT asin FROM product WHERE len(asin) <= 20 AND len(group_name) <= 50),
judged(table_name, rule_name, id, asin, similar_asin) AS (
    SELECT 'product', CASE
        WHEN len(asin) > 20 OR len(group_name) > 50 THEN 'max_length'
        WHEN row_number() OVER (PARTITION BY asin, len(group_name) > 50 ORDER BY product_id) > 1 THEN 'primary_key'
    END, product_id, asin, NULL::VARCHAR FROM product
    UNION ALL SELECT 'category', 'foreign_key', category_id, NULL, NULL FROM lost
    UNION ALL SELECT 'review', CASE
        WHEN len(asin) > 20 OR len(customer_id) > 20 THEN 'max_length'
        WHEN asin IS NOT NULL AND asin NOT IN (FROM asins) THEN 'foreign_key'
    END, review_id, asin, NULL FROM review
    UNION ALL SELECT 'product_category', CASE
        WHEN len(asin) > 20 THEN 'max_length'
        WHEN asin NOT IN (FROM asins) OR category_id NOT IN (FROM categories) THEN 'foreign_key'
        WHEN row_number() OVER (PARTITION BY asin, category_id) > 1 THEN 'primary_key'
    END, category_id, asin, NULL FROM product_category
    UNION ALL SELECT 'product_similar', CASE
        WHEN len(asin) > 20 OR len(similar_asin) > 20 THEN 'max_length'
        WHEN asin = similar_asin THEN 'no_self_edge'
        WHEN asin NOT IN (FROM asins) OR similar_asin NOT IN (FROM asins) THEN 'foreign_key'
        WHEN row_number() OVER (PARTITION BY asin, similar_asin) > 1 THEN 'primary_key'
    END, NULL, asin, similar_asin FROM product_similar)
FROM judged WHERE rule_name IS NOT NULL
"""

PRODUCT_HISTORY = """
WITH events AS (
    SELECT DISTINCT ON (asin, event_time) asin, title, group_name, sales_rank, event_time AS valid_from
    FROM product_feed WHERE title IS NOT NULL AND len(asin) <= 20 AND len(group_name) <= 50 ORDER BY event_id DESC),
states AS (FROM events UNION ALL SELECT asin, title, group_name, sales_rank, NULL FROM product),
versions AS (
    FROM states QUALIFY (title, group_name, sales_rank) IS DISTINCT FROM
        lag((title, group_name, sales_rank)) OVER (PARTITION BY asin ORDER BY valid_from NULLS FIRST))
SELECT asin, row_number() OVER in_time AS version_no, title, group_name, sales_rank, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM versions WINDOW in_time AS (PARTITION BY asin ORDER BY valid_from NULLS FIRST)
"""
