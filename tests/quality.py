"""Invariant checks and quality metrics for jobs that have no single expected output.

Each check asserts the job's invariants and returns ``(metric, sample size)``.
"""

import numpy as np
import pyarrow as pa
from duckdb import DuckDBPyConnection

from shelfwork.graph.sql import GRAPH_CTES
from shelfwork.reports.sql import HIERARCHY


class Scorer:
    """Runs DuckDB queries and assertions against the input tables and a job's ``result``."""

    def __init__(self, database: DuckDBPyConnection, result: pa.Table):
        self.database = database
        self.database.register("result", result)

    def define(self, name: str, sql: str) -> None:
        self.database.execute(f"CREATE TABLE {name} AS {sql}")

    def row(self, sql: str) -> tuple:
        return self.database.execute(sql).fetchone()

    def assert_none(self, sql: str) -> None:
        unexpected_row = self.row(sql)
        assert unexpected_row is None, f"{unexpected_row} from {sql}"

    def assert_same(self, left: str, right: str) -> None:
        self.assert_none(
            f"(({left}) EXCEPT ALL ({right})) UNION ALL (({right}) EXCEPT ALL ({left}))"
        )


def _error_vs_mean_baseline(
    scorer: Scorer, source_sql: str, label_col: str, low: int, high: int
) -> tuple:
    scorer.define(
        "used", f"SELECT *, review_date >= '2024-01-01' AS is_later FROM ({source_sql})"
    )
    scorer.assert_same(
        f"SELECT review_id, {label_col} FROM result",
        f"SELECT review_id, {label_col} FROM used WHERE is_later",
    )
    scorer.assert_none(
        f"FROM result WHERE (predicted BETWEEN {low} AND {high}) IS NOT TRUE"
    )
    train_mean = f"(SELECT avg({label_col}) FROM used WHERE NOT is_later)"
    relative_rmse = f"sqrt(avg(({label_col} - predicted) ** 2) / avg(({label_col} - {train_mean}) ** 2))"
    return scorer.row(f"SELECT {relative_rmse}, count(*) FROM result")


def predict_ratings(scorer: Scorer) -> tuple:
    """Compute the rating RMSE relative to a baseline that predicts the training mean."""
    return _error_vs_mean_baseline(
        scorer, "FROM review WHERE rating BETWEEN 1 AND 5", "rating", 1, 5
    )


def predict_review_helpfulness(scorer: Scorer) -> tuple:
    """Compute the helpfulness RMSE relative to a baseline that predicts the training mean."""
    source_sql = "SELECT *, helpful / votes AS ratio FROM review WHERE votes > 0 AND helpful BETWEEN 0 AND votes"
    return _error_vs_mean_baseline(scorer, source_sql, "ratio", 0, 1)


def estimate_sales_rank(scorer: Scorer) -> tuple:
    """Compute the RMSE of log sales rank relative to a baseline that predicts its training mean."""
    scorer.assert_same(
        "SELECT asin, held_out, sales_rank FROM result",
        """SELECT asin, coalesce(sales_rank, 0) > 0 AS ranked, sales_rank FROM product
           WHERE NOT ranked OR product_id % 5 = 0""",
    )
    scorer.assert_none(
        "FROM result WHERE (estimated_rank >= 1 AND isfinite(estimated_rank)) IS NOT TRUE"
    )
    train_mean = "(SELECT avg(ln(sales_rank)) FROM product WHERE sales_rank > 0 AND product_id % 5 <> 0)"
    return scorer.row(
        f"""SELECT sqrt(avg(ln(sales_rank / estimated_rank) ** 2) / avg((ln(sales_rank) - {train_mean}) ** 2)), count(*)
            FROM result WHERE held_out"""
    )


def classify_product_group(scorer: Scorer) -> tuple:
    """Compute the accuracy gain over a majority-class baseline."""
    scorer.assert_same(
        "SELECT asin, held_out, group_name FROM result",
        "SELECT asin, product_id % 5 = 0, group_name FROM product",
    )
    scorer.define(
        "learned", "SELECT group_name AS predicted_group FROM result WHERE NOT held_out"
    )
    scorer.assert_none("FROM result ANTI JOIN learned USING (predicted_group)")
    scorer.assert_none("""SELECT lower(title) FROM result JOIN product USING (asin)
           GROUP BY ALL HAVING count(DISTINCT predicted_group) > 1""")
    gain = "(group_name = predicted_group)::INT - (group_name = (SELECT mode(predicted_group) FROM learned))::INT"
    return scorer.row(f"SELECT avg({gain}), count(*) FROM result WHERE held_out")


def _assert_valid_top_k(scorer: Scorer, k: int) -> None:
    """Assert that ``lists`` ranks ``k`` distinct eligible products per owner, or all of them if fewer exist.

    A product is eligible if it is in ``product`` and not in ``barred`` for that owner.
    """
    lengths_sql = f"SELECT owner, least({k}, (SELECT count(*) FROM product) - count(*)) AS length FROM barred GROUP BY 1"
    scorer.assert_same(
        "SELECT owner, place FROM lists",
        f"SELECT owner, unnest(range(1, length + 1)) FROM ({lengths_sql})",
    )
    scorer.assert_none("SELECT owner, asin FROM lists GROUP BY ALL HAVING count(*) > 1")
    scorer.assert_none("FROM lists SEMI JOIN barred USING (owner, asin)")
    scorer.assert_none(
        "FROM lists WHERE score IS NULL OR asin NOT IN (SELECT asin FROM product)"
    )
    scorer.assert_none(
        "FROM lists QUALIFY score > lag(score) OVER (PARTITION BY owner ORDER BY place)"
    )


def _hits_vs_popularity_baseline(scorer: Scorer, k: int, hits_expr: str) -> tuple:
    """Compute the hits of ``lists`` against ``wanted``, relative to a popularity baseline.

    ``hits_expr`` is the SQL aggregate that counts hits. The baseline recommends each owner's top ``k``
    ``popular`` products that are not in ``barred``.
    """
    scorer.define(
        "baseline",
        f"""SELECT owner, asin
            FROM (SELECT owner, unnest(range(1, count(*) + {k} + 1)) AS position FROM barred GROUP BY owner)
            JOIN (SELECT asin, row_number() OVER (ORDER BY n DESC NULLS LAST, asin) AS position
                  FROM product LEFT JOIN popular USING (asin)) USING (position)
            ANTI JOIN barred USING (owner, asin)
            QUALIFY row_number() OVER (PARTITION BY owner ORDER BY position) <= {k}""",
    )
    hit_queries = [
        f"(SELECT {hits_expr} FROM wanted JOIN {table} USING (owner, asin))"
        for table in ("lists", "baseline")
    ]
    return scorer.row(
        f"SELECT {hit_queries[0]} / {hit_queries[1]}, {hits_expr} FROM wanted"
    )


def recommend_products(scorer: Scorer) -> tuple:
    """Count customers who later liked a recommended product, relative to recommending the most liked products."""
    scorer.define("lists", "SELECT * RENAME (customer_id AS owner) FROM result")
    scorer.define(
        "used",
        """SELECT customer_id AS owner, asin, rating > 3 AS liked, review_date < '2024-01-01' AS earlier
           FROM review SEMI JOIN product USING (asin) WHERE owner IS NOT NULL""",
    )
    has_prior_like = "owner IN (SELECT owner FROM used WHERE earlier AND liked)"
    scorer.define(
        "barred",
        f"SELECT DISTINCT owner, asin FROM used WHERE earlier AND {has_prior_like}",
    )
    scorer.define(
        "wanted",
        f"SELECT owner, asin FROM used WHERE liked AND {has_prior_like} EXCEPT FROM barred",
    )
    scorer.define(
        "popular",
        "SELECT asin, count(DISTINCT owner) AS n FROM used WHERE earlier AND liked GROUP BY ALL",
    )
    _assert_valid_top_k(scorer, 10)
    return _hits_vs_popularity_baseline(scorer, 10, "count(DISTINCT owner)")


def suggest_similar_products(scorer: Scorer) -> tuple:
    """Compute recall on held-out edges, relative to suggesting the products with the highest in-degree."""
    scorer.define(
        "lists", "SELECT asin AS owner, place, similar_asin AS asin, score FROM result"
    )
    scorer.define(
        "used",
        f"{GRAPH_CTES} SELECT *, product_id % 5 = 0 AS hidden FROM edges JOIN product ON asin = src",
    )
    scorer.define(
        "barred",
        "SELECT asin AS owner, asin FROM product EXCEPT SELECT src, src FROM used WHERE NOT hidden",
    )
    scorer.define("wanted", "SELECT src AS owner, dst AS asin FROM used WHERE hidden")
    scorer.define(
        "popular",
        "SELECT dst AS asin, count(*) AS n FROM used WHERE NOT hidden GROUP BY ALL",
    )
    _assert_valid_top_k(scorer, 5)
    return _hits_vs_popularity_baseline(scorer, 5, "count(*)")


def segment_reviewers(scorer: Scorer) -> tuple:
    """Compute the within-cluster sum of squares as a fraction of the total sum of squares."""
    scorer.assert_same(
        "SELECT customer_id, n_reviews, round(avg_rating, 7), round(avg_helpful_ratio * pi(), 7) FROM result",
        """SELECT customer_id, count(*), round(avg(rating), 7) AS a,
               round(avg(helpful / votes) FILTER (votes > 0) * pi(), 7) AS b
           FROM review WHERE customer_id IS NOT NULL GROUP BY 1 HAVING a + b IS NOT NULL""",
    )
    scorer.assert_none("FROM result WHERE (segment BETWEEN 0 AND 5) IS NOT TRUE")
    reviewers = scorer.database.sql(
        "SELECT segment, ln(n_reviews), avg_rating, avg_helpful_ratio FROM result"
    ).df()
    if len(reviewers) < 500:
        return None, len(reviewers)
    labels, points = reviewers.pop("segment").to_numpy(), reviewers.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    return distances[np.arange(len(points)), labels].sum() / (points**2).sum(), len(
        points
    )


def approx_reviewers_by_category(scorer: Scorer) -> tuple:
    """Compute the fraction of estimates within 5% or 2 of the exact count, whichever is larger."""
    scorer.define(
        "truth",
        f"""{HIERARCHY} SELECT category_id, count(DISTINCT customer_id) AS n
            FROM closure JOIN review USING (asin) GROUP BY ALL HAVING n > 0""",
    )
    scorer.assert_same(
        "SELECT category_id FROM result", "SELECT category_id FROM truth"
    )
    from_clause = "FROM result JOIN truth USING (category_id)"
    scorer.assert_none(
        f"{from_clause} WHERE abs(n_reviewers - n) > greatest(0.15 * n, 3)"
    )
    return scorer.row(
        f"SELECT avg((abs(n_reviewers - n) <= greatest(0.05 * n, 2))::INT), count(*) {from_clause}"
    )


def approx_helpful_quantiles(scorer: Scorer) -> tuple:
    """Compute the maximum quantile rank error, beyond a one-review tolerance, as a fraction of the group's reviews."""
    scorer.define(
        "used",
        """SELECT group_name, rating, helpful / votes AS value FROM review JOIN product USING (asin)
           WHERE rating BETWEEN 1 AND 5 AND votes > 0 AND helpful IS NOT NULL""",
    )
    scorer.assert_same(
        "SELECT group_name, rating, pct, n_reviews FROM result",
        "SELECT group_name, rating, unnest([10, 25, 50, 75, 90]), count(*) FROM used GROUP BY 1, 2",
    )
    scorer.assert_none("SELECT group_name, rating, ratio FROM result EXCEPT FROM used")
    return scorer.row(
        """SELECT max(miss), count(*) FROM (
               SELECT greatest((count_if(value < ratio) - 1) / count(*) - pct / 100,
                               pct / 100 - (count_if(value <= ratio) + 1) / count(*), 0) AS miss
               FROM result JOIN used USING (group_name, rating) GROUP BY group_name, rating, pct)"""
    )


def approx_rank_percentiles(scorer: Scorer) -> tuple:
    """Compute the maximum absolute error of ``top_share`` against the exact cumulative distribution."""
    scorer.assert_same(
        "SELECT asin, group_name, sales_rank FROM result",
        "SELECT asin, group_name, sales_rank FROM product WHERE sales_rank > 0",
    )
    group_window = "OVER (PARTITION BY group_name ORDER BY sales_rank)"
    scorer.assert_none(
        f"FROM result QUALIFY top_share < max(top_share) {group_window} OR top_share NOT BETWEEN 0 AND 1"
    )
    errors_sql = (
        f"SELECT abs(top_share - cume_dist() {group_window}) AS miss FROM result"
    )
    return scorer.row(f"SELECT max(miss), count(*) FROM ({errors_sql})")


def approx_heavy_reviewers(scorer: Scorer) -> tuple:
    """Compute the maximum review count error as a fraction of that year's total."""
    scorer.define(
        "truth",
        """SELECT year(review_date) AS review_year, customer_id, count(*) AS n,
               sum(n) OVER (PARTITION BY review_year) AS total
           FROM review WHERE customer_id IS NOT NULL GROUP BY 1, 2""",
    )
    scorer.assert_none(
        "FROM truth ANTI JOIN result USING (review_year, customer_id) WHERE n >= 0.002 * total"
    )
    from_clause = "FROM result LEFT JOIN truth USING (review_year, customer_id)"
    scorer.assert_none(
        f"{from_clause} WHERE (n >= 0.001 * total AND year_total = total) IS NOT TRUE"
    )
    return scorer.row(f"SELECT max(abs(n_reviews - n) / total), count(*) {from_clause}")
