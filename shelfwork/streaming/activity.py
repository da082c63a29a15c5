"""Event-time review aggregations: daily ratings per product group and sessions per customer.

An event is included if it was received within ``lateness`` of its event time. This check uses only the event's
own timestamps, so the result is independent of micro-batch boundaries. Events must arrive in ``received_at``
order, within a tolerance of ``lateness``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.reviews import IS_LOW, MERGED_RATING_TOTALS, rating_totals
from shelfwork.functions.time import as_instant, interval, periods_since_epoch
from shelfwork.operators.joins import prefilter_by_keys, spread_join
from shelfwork.operators.scratch import materialize
from shelfwork.sources.store import Store
from shelfwork.streaming.live import (
    LiveTable,
    LookupSource,
    resolve_lookup,
    start_incremental_stream,
)

WATERMARK_DELAY = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)

DAILY_GROUP_RATINGS = LiveTable(
    "daily_group_ratings",
    "group_name string, event_date date, n_reviews bigint, n_low_reviews bigint, n_rated bigint, rating_sum bigint, "
    "avg_rating double",
    f"SELECT group_name, event_date, {MERGED_RATING_TOTALS} FROM {{rows}} GROUP BY group_name, event_date",
)
CLOSED_SESSIONS = LiveTable(
    "closed_session",
    "customer_id string, first_time timestamp_ntz, last_time timestamp_ntz, n_events bigint, n_low bigint",
)
OPEN_SESSIONS = LiveTable("open_session", CLOSED_SESSIONS.schema)


def keep_daily_group_ratings(
    events: DataFrame,
    product: LookupSource,
    folder: str,
    every: str | None = None,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Maintain ``DAILY_GROUP_RATINGS``: review event count, low-rating count and mean rating per group and day."""

    def process_batch(batch: DataFrame, store: Store) -> Store:
        product_groups = prefilter_by_keys(
            resolve_lookup(product).select("asin", "group_name"), batch.select("asin")
        )
        enriched = spread_join(batch, product_groups, "asin", by="event_id")
        daily_totals = enriched.groupBy(
            "group_name", expr("date(event_time) AS event_date")
        ).agg(*rating_totals())
        return store.stage(
            appended={DAILY_GROUP_RATINGS.log: DAILY_GROUP_RATINGS.folded(daily_totals)}
        )

    return start_incremental_stream(
        _deduplicate_within_watermark(events, lateness),
        folder,
        process_batch,
        [DAILY_GROUP_RATINGS],
        every,
    )


def keep_sessions(
    events: DataFrame,
    folder: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Sessionize each customer's events, starting a new session after more than ``gap`` of inactivity.

    A session stays in ``OPEN_SESSIONS`` while a late event could still extend it or merge it with another, and
    then moves to ``CLOSED_SESSIONS``. Spark's built-in session windows would emit it only once closed. Events are
    pre-aggregated into ``gap``-sized buckets, so even a hot key such as a shared account has few rows to merge.
    """

    def process_batch(batch: DataFrame, store: Store) -> Store:
        event_spans = batch.selectExpr(
            "customer_id",
            "event_time AS first_time",
            "event_time AS last_time",
            "1 AS n_events",
            f"if({IS_LOW}, 1, 0) AS n_low",
        )
        bucketed_spans = _aggregate_spans(
            event_spans, periods_since_epoch("first_time", gap)
        )
        sessions = materialize(
            _merge_sessions(bucketed_spans.union(OPEN_SESSIONS.read(store)), gap)
        )

        max_received_at = batch.selectExpr("max(received_at)").first()[0]
        is_closed = f"last_time < TIMESTAMP_NTZ '{max_received_at}' - {interval(2 * lateness + gap)}"
        return store.stage(
            {OPEN_SESSIONS.name: sessions.filter(f"NOT {is_closed}")},
            appended={CLOSED_SESSIONS.name: sessions.filter(is_closed)},
        )

    customer_events = events.filter("customer_id IS NOT NULL")
    return start_incremental_stream(
        _deduplicate_within_watermark(customer_events, lateness),
        folder,
        process_batch,
        [CLOSED_SESSIONS],
        every,
    )


def read_all_sessions(store: Store) -> DataFrame:
    """Return both the closed and open sessions written by ``keep_sessions``."""
    return CLOSED_SESSIONS.read(store).union(OPEN_SESSIONS.read(store))


def _deduplicate_within_watermark(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Drop late events and deduplicate by ``event_id``.

    The watermark uses arrival time, so a producer whose clock runs fast cannot advance it.
    """
    return (
        events.filter(f"received_at <= event_time + {interval(lateness)}")
        .withColumn("arrival", expr(as_instant("received_at")))
        .withWatermark("arrival", f"{lateness.total_seconds():.0f} seconds")
        .dropDuplicatesWithinWatermark(["event_id"])
        .drop("arrival")
    )


def _merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    window_spec = "PARTITION BY customer_id ORDER BY first_time"
    previous_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.selectExpr(
        "*", f"first_time > {previous_end} + {interval(gap)} AS after_gap"
    )
    return _aggregate_spans(
        flagged.selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS n_gaps"),
        "n_gaps",
    )


def _aggregate_spans(spans: DataFrame, group_expr: str) -> DataFrame:
    aggregated = spans.groupBy("customer_id", expr(f"{group_expr} AS span")).agg(
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        expr("sum(n_events) AS n_events"),
        expr("sum(n_low) AS n_low"),
    )
    return aggregated.drop("span")
