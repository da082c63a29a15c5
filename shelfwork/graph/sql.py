"""DuckDB reference queries used by the tests to verify the Spark graph jobs."""

from shelfwork.reports.sql import BETTER_SELLING_SIMILAR_ALL, TOP_SELLERS_BY_GROUP

GRAPH_CTES = """
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT asin AS src, similar_asin AS dst FROM product_similar
    WHERE src <> dst AND asin IN (SELECT asin FROM product) AND similar_asin IN (SELECT asin FROM product)),
neighbours AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)
"""

SIMILAR_COMPONENTS = f"""{GRAPH_CTES},
labels (asin, component) USING KEY (asin) AS (
    SELECT asin, asin FROM product
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels changed JOIN neighbours ON src = changed.asin JOIN recurring.labels known ON known.asin = dst
    WHERE changed.component < known.component GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

_LABEL_STEP = """,
labels_{new} AS MATERIALIZED (
    SELECT dst AS asin, first(community ORDER BY votes DESC, community) AS community
    FROM (SELECT dst, community, count(*) AS votes FROM voices JOIN labels_{old} ON src = asin GROUP BY ALL)
    GROUP BY dst)"""

SIMILAR_COMMUNITIES = f"""{GRAPH_CTES},
voices AS MATERIALIZED (FROM neighbours UNION ALL SELECT asin, asin FROM product),
labels_0 AS (SELECT asin, asin AS community FROM product)
{"".join(_LABEL_STEP.format(old=step, new=step + 1) for step in range(10))}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_10
"""

_SCORE_STEP = """,
scores_{new} AS MATERIALIZED (
    SELECT asin, n_out, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(n_out = 0, score, 0)) OVER () / n) AS score
    FROM scores_{old}
    LEFT JOIN (SELECT dst, sum(score / n_out) AS inflow FROM edges JOIN scores_{old} ON src = asin GROUP BY dst)
        ON dst = asin)"""

SIMILAR_PAGERANK = f"""{GRAPH_CTES},
scores_0 AS MATERIALIZED (
    SELECT asin, (SELECT count(*) FROM edges WHERE src = asin) AS n_out, count(*) OVER () AS n, 1 / n AS score
    FROM product)
{"".join(_SCORE_STEP.format(old=step, new=step + 1) for step in range(20))}
SELECT asin, score FROM scores_20
"""

SIMILAR_TRIANGLES = f"""{GRAPH_CTES},
closed AS (
    SELECT a.src AS asin, count(*) AS n FROM neighbours a
    JOIN neighbours b ON a.src = b.src AND a.dst < b.dst JOIN neighbours c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY ALL)
SELECT asin, count(dst) AS degree, coalesce(n, 0) AS n_triangles,
    2 * n_triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM product LEFT JOIN closed USING (asin) LEFT JOIN neighbours ON src = asin GROUP BY asin, n
"""

HOPS_TO_TOP_SELLER = f"""{GRAPH_CTES},
reached (asin, hops, top_seller) USING KEY (asin) AS (
    SELECT asin, 0, asin FROM ({TOP_SELLERS_BY_GROUP})
    UNION ALL
    SELECT src, min(hops) + 1, min(top_seller) FROM reached JOIN edges ON dst = asin
    WHERE src NOT IN (SELECT asin FROM recurring.reached) GROUP BY src)
SELECT asin, hops, top_seller FROM product LEFT JOIN reached USING (asin)
"""

BETTER_SELLER_CHAINS = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT asin, similar_asin AS next_asin, sales_rank FROM ({BETTER_SELLING_SIMILAR_ALL}) WHERE place = 1),
walks AS (
    SELECT asin, asin AS final_asin, sales_rank AS final_rank, 0 AS n_steps FROM product
    UNION ALL
    SELECT walks.asin, next_asin, sales_rank, n_steps + 1 FROM walks JOIN moves ON moves.asin = final_asin)
SELECT DISTINCT ON (asin) asin, next_asin, final_asin, final_rank, n_steps
FROM walks LEFT JOIN moves USING (asin) ORDER BY n_steps DESC
"""
