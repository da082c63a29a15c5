"""Streaming ingestion of dump files and review events, with a quarantine for invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwork.ingest import audits, normalize
from shelfwork.ingest.dump import parse_dump
from shelfwork.maintenance.upserts import flag_unknown_products
from shelfwork.operators.scratch import materialize
from shelfwork.schema import MAX_KEY_LENGTH, SCHEMAS
from shelfwork.sources.dump_files import DEFAULT_ENCODING, read_dump_files
from shelfwork.sources.store import Store
from shelfwork.streaming.live import (
    LiveTable,
    LookupSource,
    resolve_lookup,
    start_incremental_stream,
)

_STATUS_EXPR = f"""CASE
    WHEN review_date IS NULL THEN 'no_date'
    WHEN length(asin) > {MAX_KEY_LENGTH} OR length(customer_id) > {MAX_KEY_LENGTH} THEN 'too_long'
    WHEN unknown_product THEN 'unknown_product'
    ELSE 'accepted'
END"""

DUMP_PRODUCTS = LiveTable(
    "dump_product",
    "asin string, file_name string, record_no bigint, title string, group_name string, sales_rank int, "
    "n_records bigint, n_reviews bigint",
    "SELECT asin, first.*, n_records, n_reviews FROM ("
    "SELECT asin, min(struct(file_name, record_no, title, group_name, sales_rank)) AS first, "
    "sum(n_records) AS n_records, sum(n_reviews) AS n_reviews FROM {rows} GROUP BY asin)",
)
DUMP_REVIEWS = LiveTable("review", SCHEMAS["review"])
DUMP_QUARANTINE = LiveTable(
    "quarantine",
    "file_name string, record_no bigint, faults array<string>, line_no bigint, line string",
)
ACCEPTED_REVIEWS = LiveTable("accepted", f"{SCHEMAS['review_feed']}, status string")
REJECTED_REVIEWS = LiveTable("quarantine", ACCEPTED_REVIEWS.schema)


def ingest_dump_files(
    files: DataFrame,
    folder: str,
    every: str | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> StreamingQuery:
    """Ingest files from ``watch_dump_files`` into ``DUMP_PRODUCTS``, ``DUMP_REVIEWS`` and ``DUMP_QUARANTINE``.

    Each product uses its first valid record in file name order, even if that file arrives last. Review ids
    are assigned in arrival order.
    """

    def process_batch(batch: DataFrame, store: Store) -> Store:
        file_paths = {row.address for row in batch.collect()}
        dump = parse_dump(
            read_dump_files(store.spark, file_paths, encoding), keep_raw_lines=True
        )
        last_review_id = store.notes.get("last_review_id", 0)
        staged = store.stage(
            appended={
                DUMP_PRODUCTS.log: DUMP_PRODUCTS.folded(
                    dump.sound_records.selectExpr("*", "1 AS n_records")
                ),
                DUMP_REVIEWS.name: normalize.reviews(
                    dump, normalize.with_record_offsets(dump), last_review_id
                ),
                DUMP_QUARANTINE.name: audits.quarantined_lines(dump),
            }
        )
        return staged.noting(
            last_review_id=last_review_id
            + staged.last_written(DUMP_REVIEWS.name).count()
        )

    return start_incremental_stream(
        files,
        folder,
        process_batch,
        [DUMP_PRODUCTS, DUMP_REVIEWS, DUMP_QUARANTINE],
        every,
    )


def take_in_reviews(
    events: DataFrame, product: LookupSource, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and validate review events, routing them by ``status`` to ``ACCEPTED_REVIEWS`` or ``REJECTED_REVIEWS``.

    An event may be redelivered at any time, so the state store keeps every event id.
    """

    def process_batch(batch: DataFrame, store: Store) -> Store:
        flagged = flag_unknown_products(batch, resolve_lookup(product))
        validated = materialize(
            flagged.selectExpr(*batch.columns, f"{_STATUS_EXPR} AS status")
        )
        return store.stage(
            appended={
                ACCEPTED_REVIEWS.name: validated.filter("status = 'accepted'"),
                REJECTED_REVIEWS.name: validated.filter("status != 'accepted'"),
            }
        )

    return start_incremental_stream(
        events.dropDuplicates(["event_id"]),
        folder,
        process_batch,
        [ACCEPTED_REVIEWS, REJECTED_REVIEWS],
        every,
    )
