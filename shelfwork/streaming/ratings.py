"""Per-product rating statistics, initialized from stored reviews and updated incrementally from the review feed.

The stored ``review`` table is read once, when an output folder is initialized. No batch reads it again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.numeric import truncated_mean
from shelfwork.functions.reviews import (
    MERGED_RATING_TOTALS,
    RATING_TOTALS,
    rating_totals,
)
from shelfwork.operators.scratch import materialize
from shelfwork.sources.store import Store
from shelfwork.streaming.live import (
    ID_RANGE_EXPR,
    LiveTable,
    cluster_by_id_range,
    build_id_range_filter,
    start_incremental_stream,
    initialize_tables,
)

_PAIR_COLUMNS = ["asin", "review_date", "rating"]

PRODUCT_STATS = LiveTable(
    "product_stats",
    "asin string, n_reviews bigint, n_low_reviews bigint, n_rated bigint, rating_sum bigint, avg_rating double",
    f"SELECT * FROM (SELECT asin, {MERGED_RATING_TOTALS} FROM {{rows}} GROUP BY asin) "
    f"WHERE {' OR '.join(f'{name} != 0' for name in RATING_TOTALS)}",
)
RATING_TREND = LiveTable(
    "rating_trend",
    "asin string, n_pairs bigint, last_date date, rating_sum bigint, running_avg decimal(12, 2)",
    f"SELECT *, {truncated_mean('rating_sum', 'n_pairs')} AS running_avg FROM ("
    "SELECT asin, sum(n_pairs) AS n_pairs, max(last_date) AS last_date, sum(rating_sum) AS rating_sum "
    "FROM {rows} GROUP BY asin)",
)
# Stored reviews have a null event time. Nulls sort first, so any event supersedes the stored version.
_REVIEW_VERSIONS = LiveTable(
    "review_version",
    "id_range bigint, review_id bigint, event_time timestamp_ntz, event_id bigint, asin string, rating int",
    "SELECT id_range, review_id, latest.* FROM ("
    "SELECT id_range, review_id, max(struct(event_time, event_id, asin, rating)) AS latest FROM {rows} GROUP BY ALL)",
)
_STORED_PAIRS = LiveTable("stored_pair", "asin string, review_date date, rating int")


def keep_product_stats(
    events: DataFrame, review: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PRODUCT_STATS``: review count, low-rating count and mean rating per product.

    Only the latest version of a review counts. A newer version is added to its product's totals, and the
    previous version is retracted. The two versions may belong to different products.
    """

    def aggregate_stats(weighted_reviews: DataFrame) -> DataFrame:
        deltas = (
            weighted_reviews.filter("asin IS NOT NULL")
            .groupBy("asin")
            .agg(*rating_totals("weight"))
        )
        return PRODUCT_STATS.folded(deltas)

    def process_batch(batch: DataFrame, store: Store) -> Store:
        current_versions = _REVIEW_VERSIONS.read(
            store, batch.select("review_id"), build_id_range_filter(batch)
        )
        new_versions = materialize(
            _REVIEW_VERSIONS.folded(batch.selectExpr("*", ID_RANGE_EXPR))
            .join(
                current_versions.selectExpr("review_id", "struct(*) AS old"),
                "review_id",
                "left",
            )
            .filter("(event_time, event_id) > (old.event_time, old.event_id)")
        )
        changes = new_versions.selectExpr(
            "stack(2, asin, rating, 1, old.asin, old.rating, -1) AS (asin, rating, weight)"
        )
        return store.stage(
            appended={
                _REVIEW_VERSIONS.log: new_versions.drop("old"),
                PRODUCT_STATS.log: aggregate_stats(changes),
            }
        )

    null_event_columns = (
        "cast(NULL AS timestamp_ntz) AS event_time",
        "bigint(NULL) AS event_id",
    )
    initial_versions = cluster_by_id_range(
        review.selectExpr(
            ID_RANGE_EXPR, "review_id", *null_event_columns, "asin", "rating"
        )
    )
    initialize_tables(
        folder,
        {
            _REVIEW_VERSIONS: initial_versions,
            PRODUCT_STATS: aggregate_stats(review.selectExpr("*", "1 AS weight")),
        },
    )
    return start_incremental_stream(
        events, folder, process_batch, [_REVIEW_VERSIONS, PRODUCT_STATS], every
    )


def keep_rating_trend(
    events: DataFrame, review: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``RATING_TREND``: each product's latest running average over its distinct (date, rating) pairs.

    A new review version adds its pair without retracting earlier ones. Stored pairs seed the stream's
    deduplication state in the first batch, so later batches are checked against that state alone.
    """

    def process_batch(new_pairs: DataFrame, store: Store) -> Store:
        deltas = new_pairs.selectExpr(
            "asin", "1 AS n_pairs", "review_date AS last_date", "rating AS rating_sum"
        )
        return store.stage(appended={RATING_TREND.log: RATING_TREND.folded(deltas)})

    (stored_pairs_path,) = initialize_tables(
        folder, {_STORED_PAIRS: review.select(_PAIR_COLUMNS).distinct()}
    ).paths(_STORED_PAIRS.log)
    stored_pairs = events.sparkSession.readStream.schema(_STORED_PAIRS.schema).parquet(
        stored_pairs_path
    )
    pairs = stored_pairs.union(events.select(_PAIR_COLUMNS))
    return start_incremental_stream(
        pairs.dropna().dropDuplicates(_PAIR_COLUMNS),
        folder,
        process_batch,
        [RATING_TREND],
        every,
    )
