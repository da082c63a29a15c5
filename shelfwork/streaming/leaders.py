"""Incremental top-k rankings per product group. Each batch is ranked against the current leaders, not all rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.joins import prefilter_by_keys, spread_join
from shelfwork.operators.ranking import top_k_per_group, union_all
from shelfwork.operators.scratch import materialize, materialize_and_measure
from shelfwork.reports.customers import most_active_first
from shelfwork.reports.sellers import SALES_RANK_ORDER
from shelfwork.sources.store import Store
from shelfwork.streaming.live import (
    ID_RANGE_EXPR,
    LiveTable,
    LookupSource,
    resolve_lookup,
    build_id_range_filter,
    start_incremental_stream,
    initialize_tables,
)

_RANK_COLUMNS = ("group_name", "asin", "sales_rank")

TOP_REVIEWERS = LiveTable(
    "top_reviewers",
    "group_name string, place int, customer_id string, n_reviews bigint",
)
TOP_SELLERS = LiveTable(
    "top_sellers", "group_name string, place int, asin string, sales_rank int"
)
_PRODUCT_EVENTS = LiveTable(
    "sighting",
    "group_name string, asin string, sales_rank int, event_time timestamp_ntz, event_id bigint",
    "SELECT latest.group_name, asin, latest.sales_rank, latest.event_time, latest.event_id FROM ("
    "SELECT asin, max(struct(event_time, event_id, group_name, sales_rank)) AS latest FROM {rows} GROUP BY asin)",
)
_TOP_SELLER_CANDIDATES = LiveTable(
    "shortlist",
    "group_name string, asin string, sales_rank int, place int, is_fence boolean",
)

# A struct key lets rows with a null customer_id match in joins like any other row.
_REVIEWER_FIELD = "reviewer struct<group_name: string, customer_id: string>"
_COUNTED_REVIEWS = LiveTable(
    "counted_review", f"id_range bigint, review_id bigint, {_REVIEWER_FIELD}"
)
_REVIEW_COUNTS = LiveTable(
    "review_count",
    f"{_REVIEWER_FIELD}, count bigint",
    "SELECT reviewer, sum(count) AS count FROM {rows} GROUP BY reviewer",
)


def keep_top_reviewers(
    events: DataFrame,
    product: LookupSource,
    folder: str,
    every: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Maintain ``TOP_REVIEWERS``: the ``k`` customers per product group with the most distinct reviews in the feed.

    Counts never decrease, so the only candidates are the current top ``k`` and the customers updated by the batch.
    Skewed product keys are detected separately for each batch.
    """

    def process_batch(batch: DataFrame, store: Store) -> Store:
        product_groups = prefilter_by_keys(
            resolve_lookup(product).select("asin", "group_name"), batch.select("asin")
        )
        reviews = spread_join(batch, product_groups, "asin", by="event_id")
        reviews = reviews.selectExpr(
            ID_RANGE_EXPR, "review_id", "struct(group_name, customer_id) AS reviewer"
        ).distinct()
        counted_reviews = _COUNTED_REVIEWS.read(
            store, batch.select("review_id"), build_id_range_filter(batch)
        )
        new_reviews = materialize(
            reviews.join(counted_reviews, reviews.columns, "left_anti")
        )

        count_deltas = new_reviews.groupBy("reviewer").count()
        totals = _REVIEW_COUNTS.folded(
            count_deltas.union(
                _REVIEW_COUNTS.read(store, new_reviews.select("reviewer"))
            )
        )
        candidates = union_all(
            totals.selectExpr("reviewer.*", "count AS n_reviews"),
            TOP_REVIEWERS.read(store),
        )
        candidates = candidates.groupBy("group_name", "customer_id").agg(
            expr("max(n_reviews) AS n_reviews")
        )
        top_reviewers = top_k_per_group(
            candidates, ["group_name"], most_active_first(), k
        )
        return store.stage(
            {
                TOP_REVIEWERS.name: top_reviewers.select(
                    "group_name", "place", "customer_id", "n_reviews"
                )
            },
            appended={
                _COUNTED_REVIEWS.log: new_reviews,
                _REVIEW_COUNTS.log: count_deltas,
            },
        )

    return start_incremental_stream(
        events, folder, process_batch, [_COUNTED_REVIEWS, _REVIEW_COUNTS], every
    )


def keep_top_sellers(
    events: DataFrame,
    product: DataFrame,
    folder: str,
    every: str | None = None,
    k: int = 10,
    reserve: int = 200,
) -> StreamingQuery:
    """Maintain ``TOP_SELLERS``: the ``k`` best sellers per group, based on each product's latest event.

    Top sellers can drop in rank or leave a group, so ``reserve`` extra candidates are retained, followed by a
    sentinel row (``is_fence``) beyond which the ranking is incomplete. A group is recomputed from all products
    only when its sentinel moves into the top ``k``.
    """

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        order = [*SALES_RANK_ORDER, desc("is_fence")]
        max_candidates = k + reserve + 1
        ranked = top_k_per_group(
            candidates.filter("sales_rank > 0"), ["group_name"], order, max_candidates
        )
        return ranked.selectExpr(
            *_RANK_COLUMNS, "place", f"is_fence OR place = {max_candidates} AS is_fence"
        )

    def build_output_tables(ranked: DataFrame) -> dict[LiveTable, DataFrame]:
        top_sellers = ranked.filter(f"place <= {k}").select(
            "group_name", "place", "asin", "sales_rank"
        )
        return {_TOP_SELLER_CANDIDATES: ranked, TOP_SELLERS: top_sellers}

    def process_batch(updates: DataFrame, store: Store) -> Store:
        unchanged = _TOP_SELLER_CANDIDATES.read(store).join(
            _to_candidate_rows(updates), ["asin", "is_fence"], "left_anti"
        )
        needs_recompute = f"is_fence AND place <= {k}"
        ranked, n_incomplete_groups = materialize_and_measure(
            rank_candidates(union_all(unchanged, _to_candidate_rows(updates))),
            f"count_if({needs_recompute})",
        )
        if n_incomplete_groups:
            incomplete_groups = ranked.filter(needs_recompute).select("group_name")
            current_products = _to_candidate_rows(
                _PRODUCT_EVENTS.folded(
                    union_all(updates, _PRODUCT_EVENTS.read(store), product)
                )
            )
            recomputed = rank_candidates(
                spread_join(
                    current_products,
                    incomplete_groups,
                    "group_name",
                    "left_semi",
                    by="asin",
                )
            )
            ranked = materialize(
                union_all(
                    ranked.join(incomplete_groups, "group_name", "left_anti"),
                    recomputed,
                )
            )
        return store.stage(
            {table.log: rows for table, rows in build_output_tables(ranked).items()},
            {_PRODUCT_EVENTS.log: updates},
        )

    initialize_tables(
        folder, build_output_tables(rank_candidates(_to_candidate_rows(product)))
    )
    latest_events = _PRODUCT_EVENTS.folded(
        events.filter("asin IS NOT NULL AND group_name IS NOT NULL")
    )
    return start_incremental_stream(
        latest_events, folder, process_batch, [_PRODUCT_EVENTS], every
    )


def _to_candidate_rows(products: DataFrame) -> DataFrame:
    return products.selectExpr(*_RANK_COLUMNS, "false AS is_fence")
