"""Match reviews of products that are not stored yet to events from the product feed.

The two events can arrive in either order and arbitrarily late. A watermarked stream-stream join would drop late
events and emit unmatched reviews only after a long delay, so both sides are buffered in tables instead. Only
events for products missing from the stored table are buffered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.time import interval
from shelfwork.operators.asof import with_next_event
from shelfwork.operators.joins import prefilter_by_keys, spread_join
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize
from shelfwork.sources.store import Store
from shelfwork.streaming.live import LiveTable, start_incremental_stream

_REVIEW_COLUMNS = ("event_id", "review_id", "asin", "event_time")
_MATCH_COLUMNS = ("product_time", "product_event_id", "group_name")

BUFFERED_REVIEWS = LiveTable(
    "held_review",
    "event_id bigint, review_id bigint, asin string, event_time timestamp_ntz, "
    "product_time timestamp_ntz, product_event_id bigint, group_name string",
    f"SELECT {', '.join(_REVIEW_COLUMNS)}, best.* FROM (SELECT {', '.join(_REVIEW_COLUMNS)}, "
    f"min(struct({', '.join(_MATCH_COLUMNS)})) FILTER (WHERE product_time IS NOT NULL) AS best FROM {{rows}} GROUP BY ALL)",
)
_PRODUCT_EVENTS = LiveTable(
    "sighting",
    "asin string, product_time timestamp_ntz, product_event_id bigint, group_name string",
    "SELECT DISTINCT * FROM {rows}",
)


def match_reviews_to_products(
    review_events: DataFrame,
    product_events: DataFrame,
    product: DataFrame,
    folder: str,
    every: str | None = None,
    reach: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Match each review event for an unknown product to that product's earliest event within ``reach``.

    Results are maintained in ``BUFFERED_REVIEWS``. The match columns are null until a match is found.
    """
    events = union_all(
        review_events.selectExpr("true AS is_review", *_REVIEW_COLUMNS),
        product_events.selectExpr(
            "false AS is_review", "event_id", "asin", "event_time", "group_name"
        ),
    ).filter("asin IS NOT NULL")

    def process_batch(batch: DataFrame, store: Store) -> Store:
        known_asins = prefilter_by_keys(product.select("asin"), batch.select("asin"))
        events_to_buffer = spread_join(
            batch.distinct(),
            known_asins,
            "asin",
            "left_anti",
            by="event_id",
            keys_like=batch,
        )
        events_to_buffer = materialize(events_to_buffer)
        new_product_events = events_to_buffer.filter("NOT is_review").selectExpr(
            "asin",
            "event_time AS product_time",
            "event_id AS product_event_id",
            "group_name",
        )
        reviews = union_all(
            events_to_buffer.filter("is_review").selectExpr(
                *_REVIEW_COLUMNS, "true AS is_new"
            ),
            _find_affected_reviews(
                BUFFERED_REVIEWS.read(store, new_product_events.select("asin")),
                new_product_events,
                reach,
            ),
        )
        candidate_events = new_product_events.union(
            _PRODUCT_EVENTS.read(store, events_to_buffer.select("asin"))
        )

        matched = with_next_event(
            reviews,
            candidate_events,
            "asin",
            f"event_time - {interval(reach)}",
            _MATCH_COLUMNS[:2],
        )
        within_tolerance = f"event.product_time <= event_time + {interval(reach)}"
        changed = (
            matched.withColumn("event", expr(f"if({within_tolerance}, event, NULL)"))
            .filter(
                "is_new OR event.product_event_id IS DISTINCT FROM product_event_id"
            )
            .select(*_REVIEW_COLUMNS, *(f"event.{name}" for name in _MATCH_COLUMNS))
        )
        return store.stage(
            appended={
                BUFFERED_REVIEWS.log: changed,
                _PRODUCT_EVENTS.log: new_product_events,
            }
        )

    return start_incremental_stream(
        events, folder, process_batch, [BUFFERED_REVIEWS, _PRODUCT_EVENTS], every
    )


def _find_affected_reviews(
    buffered_reviews: DataFrame, new_product_events: DataFrame, reach: timedelta
) -> DataFrame:
    """Return the buffered reviews whose match could be changed by a new product event."""
    time_bounds = new_product_events.groupBy("asin").agg(
        expr("min(product_time) AS earliest"), expr("max(product_time) AS latest")
    )
    within_tolerance = f"event_time BETWEEN earliest - {interval(reach)} AND latest + {interval(reach)}"
    return (
        spread_join(buffered_reviews, time_bounds, "asin", by="event_id")
        .filter(within_tolerance)
        .select(*_REVIEW_COLUMNS, "product_event_id")
    )
