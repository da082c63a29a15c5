"""Brute-force DuckDB reference queries that the tests use to validate the Spark audience jobs."""

from shelfwork.graph.sql import GRAPH_CTES

_MEMBERS_CTE = """
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS breadth, count(*) OVER (PARTITION BY asin) AS size
    FROM (SELECT DISTINCT asin, customer_id FROM review WHERE asin IS NOT NULL AND customer_id IS NOT NULL))
"""

CO_REVIEWED_PRODUCTS = f"""WITH {_MEMBERS_CTE}
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n_shared, round(sum(1 / (a.breadth - 1)), 9) AS affinity
FROM members a JOIN members b USING (customer_id) WHERE a.asin < b.asin
GROUP BY ALL HAVING n_shared >= 2 AND affinity >= 0.5
"""

SIMILAR_AUDIENCES = f"""WITH {_MEMBERS_CTE}
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS overlap
FROM members a JOIN members b USING (customer_id) WHERE a.asin < b.asin
GROUP BY a.asin, b.asin, a.size, b.size HAVING n_shared >= 5 AND overlap >= 0.5
"""

SIMILAR_EDGE_EVIDENCE = f"""{GRAPH_CTES}, {_MEMBERS_CTE},
categories AS (
    SELECT src, dst, count(DISTINCT category_id) AS n FROM edges JOIN product_category a ON a.asin = src
    SEMI JOIN product_category b ON b.asin = dst AND b.category_id = a.category_id GROUP BY ALL),
customers AS (
    SELECT src, dst, count(DISTINCT customer_id) AS n FROM edges JOIN members a ON a.asin = src
    SEMI JOIN members b ON b.asin = dst AND b.customer_id = a.customer_id GROUP BY ALL)
SELECT src AS asin, dst AS similar_asin, EXISTS (FROM edges back WHERE back.src = e.dst AND back.dst = e.src) AS mutual,
    s.group_name = t.group_name AS same_group,
    coalesce(categories.n, 0) AS n_shared_categories, coalesce(customers.n, 0) AS n_shared_reviewers
FROM edges e LEFT JOIN categories USING (src, dst) LEFT JOIN customers USING (src, dst)
JOIN product s ON s.asin = src JOIN product t ON t.asin = dst
"""

SHARED_REVIEW_EDITIONS = """
WITH sets AS (
    SELECT asin, list_sort(list(DISTINCT (customer_id, review_date, rating))) AS triples
    FROM review WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin, min(asin) OVER same AS family, count(*) OVER same AS family_size, len(triples) AS n_shared
FROM sets WHERE len(triples) >= 3 WINDOW same AS (PARTITION BY triples) QUALIFY family_size > 1
"""

REVIEW_DENSE_CORE = f"""WITH RECURSIVE {_MEMBERS_CTE},
peeled AS (
    SELECT *, min(least(breadth, size)) OVER () AS weakest FROM members
    UNION ALL
    SELECT *, min(least(breadth, size)) OVER () FROM (
        SELECT asin, customer_id,
            count(*) OVER (PARTITION BY customer_id) AS breadth, count(*) OVER (PARTITION BY asin) AS size
        FROM peeled WHERE weakest < 5 AND least(peeled.breadth, peeled.size) >= 5))
SELECT 'customer' AS kind, customer_id AS member_id, breadth AS degree FROM peeled WHERE weakest >= 5
UNION SELECT 'product', asin, size FROM peeled WHERE weakest >= 5
"""
