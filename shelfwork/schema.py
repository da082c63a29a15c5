"""Schemas and length limits for the catalog tables and their inputs."""

MAX_KEY_LENGTH = 20
MAX_GROUP_LENGTH = 50

CATALOG_TABLES = (
    "product",
    "review",
    "category",
    "product_category",
    "product_similar",
)

PRODUCT_FIELDS = ("title", "group_name", "sales_rank")
PRODUCT_STATS = ("n_category_paths", "n_reviews", "n_low_reviews", "avg_rating")
REVIEW_FIELDS = ("asin", "customer_id", "review_date", "rating", "votes", "helpful")

# Sort order for feed events with the same key; the latest event takes precedence.
EVENT_ORDER = ("event_time", "event_id")

_PRODUCT_DDL = "asin string, title string, group_name string, sales_rank int"
_REVIEW_DDL = (
    "review_id bigint, asin string, customer_id string, review_date date, "
    "rating int, votes int, helpful int"
)
_EDGE_DDL = "asin string, similar_asin string"
_EVENT_DDL = "event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz"
_TEXT_LINE_DDL = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "product": (
        f"product_id bigint, {_PRODUCT_DDL}, "
        "n_category_paths int, n_reviews int, n_low_reviews int, avg_rating double"
    ),
    "review": _REVIEW_DDL,
    "category": "category_id bigint, name string, parent_id bigint",
    "product_category": "asin string, category_id bigint",
    "product_similar": _EDGE_DDL,
    "pending_similar": _EDGE_DDL,
    "ledger": (
        "file_name string, run_no int, status string, n_products bigint, n_reviews bigint, first_review_id bigint"
    ),
    "product_feed": f"{_EVENT_DDL}, {_PRODUCT_DDL}",
    "review_feed": f"{_EVENT_DDL}, {_REVIEW_DDL}",
    "removal_request": "request_id bigint, asin string, category_id bigint",
    "dump_line": _TEXT_LINE_DDL,
    "delivery_line": _TEXT_LINE_DDL,
}
