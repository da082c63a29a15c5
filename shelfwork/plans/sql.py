"""DuckDB SQL reference implementations of the exports and the merge, used in tests to verify the Spark jobs."""

from shelfwork.ingest.sql import build_parse_ctes
from shelfwork.reports import sql as reports

_EXPORTS = (
    (
        reports.BEST_AND_WORST_REVIEWS,
        "review_id,asin,customer_id,review_date,rating,votes,helpful",
    ),
    (reports.BETTER_SELLING_SIMILAR, "asin,title,sales_rank"),
    (reports.RATING_TREND, "review_date,running_avg"),
    (reports.TOP_SELLERS_BY_GROUP, "group_name,asin,title,sales_rank"),
    (reports.MOST_HELPFUL_PRODUCTS, "asin,title,avg_helpful_ratio"),
    (reports.MOST_HELPFUL_CATEGORIES, "category,avg_helpful"),
    (reports.TOP_REVIEWERS_BY_GROUP, "group_name,customer_id,n_reviews"),
)


def _csv_field(column: str) -> str:
    text = f"{column}::VARCHAR"
    if column == "avg_helpful_ratio":
        text = f"regexp_replace({column}::DECIMAL(28, 9)::VARCHAR, '0{{1,8}}$', '')"
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return (
        rf"""coalesce(if(regexp_matches({text}, '[,"\r\n]'), {quoted}, {text}), '')"""
    )


def _csv_lines(report_no: int, query: str, header: str) -> str:
    order_by = "group_name, place" if "group_name" in header else "place"
    fields = ", ".join(map(_csv_field, header.split(",")))
    return f"""
    SELECT {report_no} AS report, 0::BIGINT AS row_no, '{header}' AS line
    UNION ALL SELECT {report_no}, row_number() OVER (ORDER BY {order_by}), concat_ws(',', {fields}) FROM ({query})
    """


EXPORT_REPORTS = "UNION ALL".join(
    _csv_lines(number, *export) for number, export in enumerate(_EXPORTS, start=1)
)

_VISIBLE = r"[\x00-\x08\x0E-\x1B\x21-\x84\x86-\x9F\xA1-\xFF]"
_STRIPPED_TEXT = rf"{_VISIBLE}([\x00-\x09\x0B\x0C\x0E-\xFF]*{_VISIBLE})?"

EXPORT_CATALOG_DUMP = f"""{reports.HIERARCHY},
written AS (
    SELECT * FROM product
    WHERE regexp_full_match(asin, '{_VISIBLE}{{1,20}}') AND coalesce(sales_rank, 0) >= 0 AND length(group_name) <= 50
        AND regexp_full_match(title, '({_STRIPPED_TEXT})?') AND regexp_full_match(group_name, '({_STRIPPED_TEXT})?')),
listed AS (
    SELECT asin, list_sort(list(DISTINCT similar_asin)) AS targets FROM product_similar
    WHERE similar_asin != asin AND similar_asin IN (SELECT asin FROM written) GROUP BY asin),
unwritable AS (
    SELECT linked_id AS category_id FROM above
    WHERE NOT regexp_full_match(name, '{_STRIPPED_TEXT}') OR '|' IN name OR category_id NOT BETWEEN 0 AND 2147483647),
lines AS (
    SELECT asin, 0 AS part, unnest(range(6)) AS place, trim(unnest([
        'Id: ' || product_id, 'ASIN: ' || asin, 'title: ' || title, 'group: ' || group_name,
        concat('salesrank: ', sales_rank),
        concat('similar: ', coalesce(len(targets), 0), ' ', array_to_string(targets, ' '))]), ' ') AS line
    FROM written LEFT JOIN listed USING (asin)
    UNION ALL SELECT DISTINCT asin, 1, category_id, breadcrumb
    FROM ({reports.PRODUCT_BREADCRUMBS}) ANTI JOIN unwritable USING (category_id)
    UNION ALL SELECT asin, 2, review_id, format('{{}} customer: {{}} rating: {{}} votes: {{}} helpful: {{}}',
        strftime(review_date, '%Y-%-m-%-d'), customer_id, rating, votes, helpful)
    FROM review WHERE regexp_full_match(customer_id, '{_VISIBLE}{{1,20}}') AND year(review_date) BETWEEN 1 AND 9999)
SELECT product_id, row_number() OVER (PARTITION BY asin ORDER BY part, place, line) AS line_no, line
FROM lines JOIN written USING (asin) WHERE line IS NOT NULL
"""

MERGE_DELIVERIES = f"""WITH {build_parse_ctes("delivery_line")}
SELECT 'product' AS table_name, asin, (SELECT coalesce(max(product_id), 0) FROM product) + product_id AS id,
    title AS detail
FROM loaded_product ANTI JOIN product USING (asin)
UNION ALL SELECT 'review', asin, (SELECT coalesce(max(review_id), 0) FROM review) + review_id, customer_id
FROM loaded_review
UNION ALL SELECT 'category', NULL, category_id, name FROM loaded_category ANTI JOIN category USING (category_id)
UNION ALL SELECT 'product_category', asin, category_id, NULL
FROM loaded_product_category ANTI JOIN product_category USING (asin, category_id)
UNION ALL SELECT DISTINCT 'product_similar', asin, NULL, similar_asin
FROM mentions ANTI JOIN product_similar USING (asin, similar_asin)
WHERE similar_asin IN (SELECT asin FROM product UNION SELECT asin FROM sound)
"""
