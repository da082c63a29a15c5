"""Upsert the product and review feeds into the stored tables.

For each key, the valid event with the latest ``event_time`` is applied, with ties broken by the highest
``event_id``. Upserts are therefore idempotent and unaffected by duplicate events or feed order.

Each run also publishes ``<table>_changes``, the keys it updated or inserted, and
``<table>_feed_quarantine``, the invalid events with a ``reason``.
"""

from pyspark.sql import DataFrame

from shelfwork.operators.joins import prefilter_by_keys, sparse_join, spread_join
from shelfwork.operators.numbering import get_max_id, number_rows
from shelfwork.operators.ranking import last_per_key, union_all
from shelfwork.operators.scratch import materialize
from shelfwork.schema import (
    EVENT_ORDER,
    MAX_GROUP_LENGTH,
    MAX_KEY_LENGTH,
    PRODUCT_FIELDS,
)
from shelfwork.sources.store import Store

# The rejection reason for a product event, or null if the event is valid.
PRODUCT_REJECT_REASON = f"""CASE
    WHEN asin IS NULL OR title IS NULL OR group_name IS NULL THEN 'missing_field'
    WHEN length(asin) > {MAX_KEY_LENGTH} OR length(group_name) > {MAX_GROUP_LENGTH} THEN 'too_long'
END"""

_REVIEW_REJECT_REASON = f"""CASE
    WHEN review_date IS NULL THEN 'no_date'
    WHEN length(customer_id) > {MAX_KEY_LENGTH} THEN 'too_long'
    WHEN unknown_product THEN 'unknown_product'
END"""


def upsert_products(store: Store, feed: DataFrame) -> Store:
    """Upsert products from ``feed``. Updates keep their id and statistics; new ids are assigned in asin order."""
    product = store["product"]
    events = feed.selectExpr("*", f"{PRODUCT_REJECT_REASON} AS reason")
    latest = materialize(
        _latest_valid_events(events, "asin").select("asin", *PRODUCT_FIELDS)
    )
    existing = prefilter_by_keys(product.drop(*PRODUCT_FIELDS), latest.select("asin"))
    joined = materialize(latest.join(existing, "asin", "left"))

    updates = joined.filter("product_id IS NOT NULL").selectExpr(
        "*", "'updated' AS action"
    )
    inserts = number_rows(joined.filter("product_id IS NULL"), [], ["asin"]).selectExpr(
        f"{get_max_id(product, 'product_id')} + place AS product_id",
        *latest.columns,
        "'inserted' AS action",
    )
    return _publish(
        store, "product", latest.select("asin"), union_all(updates, inserts), events
    )


def upsert_reviews(store: Store, feed: DataFrame) -> Store:
    """Upsert reviews from ``feed``. Updates overwrite every column, even when the new value is null."""
    flagged = flag_unknown_products(feed.distinct(), store["product"], keys_like=feed)
    events = materialize(
        flagged.selectExpr(*feed.columns, f"{_REVIEW_REJECT_REASON} AS reason")
    )
    latest = materialize(
        _latest_valid_events(events, "review_id").drop(
            *EVENT_ORDER, "received_at", "reason"
        )
    )
    keys = latest.select("review_id")
    existing = prefilter_by_keys(
        store["review"].selectExpr("review_id", "'updated' AS action"), keys
    )
    changes = materialize(
        latest.join(existing, "review_id", "left").fillna("inserted", ["action"])
    )
    return _publish(store, "review", keys, changes, events)


def flag_unknown_products(
    events: DataFrame, product: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``unknown_product`` to deduplicated events: true if the asin is non-null and missing from ``product``."""
    referenced_asins = (events if keys_like is None else keys_like).select("asin")
    known_asins = prefilter_by_keys(
        product.select("asin"), referenced_asins
    ).selectExpr("asin", "true AS known")
    joined = spread_join(
        events, known_asins, "asin", "left", by="event_id", keys_like=keys_like
    )
    return joined.selectExpr(
        *events.columns, "asin IS NOT NULL AND known IS NULL AS unknown_product"
    )


def with_last_action(store: Store, table: str) -> DataFrame:
    """Return ``table`` with each row's ``action`` from the last upsert: ``updated``, ``inserted`` or ``kept``."""
    df = store[table]
    changes = store[f"{table}_changes"]
    joined = sparse_join(df, changes, changes.columns[0], "left")
    return joined.select(*df.columns, "action").fillna("kept", ["action"])


def _latest_valid_events(events: DataFrame, key: str) -> DataFrame:
    return last_per_key(events.filter("reason IS NULL"), [key], EVENT_ORDER)


def _publish(
    store: Store, table: str, keys: DataFrame, changes: DataFrame, events: DataFrame
) -> Store:
    existing = store[table]
    merged = union_all(
        sparse_join(existing, keys, keys.columns, "left_anti"), changes
    ).select(existing.columns)
    updated_tables = {
        table: merged,
        f"{table}_changes": changes.select(*keys.columns, "action"),
        f"{table}_feed_quarantine": events.filter("reason IS NOT NULL").distinct(),
    }
    return store.stage(updated_tables).commit()
