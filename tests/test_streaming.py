import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from shelfwork.sources.dump_files import watch_dump_files
from shelfwork.sources.feeds import stream_feed
from shelfwork.sources.store import Store
from shelfwork.streaming import activity, awaiting, intake, leaders, ratings
from tests.sample_dump import record, review_line, write_dump
from tests.support import (
    make_arrow_table,
    make_df,
    collect_sorted_rows,
    get_shuffle_write_rows,
    settings,
    stop_at_commit,
)

START = datetime(2025, 3, 8)
DAY = date(2025, 3, 8)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)


class StreamHarness:
    """Manage a streaming job's input and output directories, feeding it one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")

    def feed(self, name, *batches):
        input_dir = self.folder / name
        input_dir.mkdir(exist_ok=True)
        for file_no, rows in enumerate(
            batches, start=len(list(input_dir.iterdir())) + 1
        ):
            pq.write_table(
                make_arrow_table(name, rows), input_dir / f"{file_no}.parquet"
            )
            os.utime(input_dir / f"{file_no}.parquet", (file_no, file_no))
        return stream_feed(self.spark, str(input_dir), name, files_per_batch=1)

    def run(self, job, *inputs, **options) -> Store:
        job(*inputs, self.output, **options).awaitTermination()
        return Store.open(self.spark, self.output)

    def run_with_stops(self, job, *inputs, **options) -> Store:
        """Interrupt the job once after publishing a batch and once before, so Spark replays a batch in each state."""
        with stop_at_commit(2, after_publishing=True):
            self.run(job, *inputs, **options)
        with stop_at_commit():
            self.run(job, *inputs, **options)
        return self.run(job, *inputs, **options)


@pytest.fixture
def rig(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


@pytest.fixture
def product(spark):
    return make_df(
        spark,
        "product",
        [(n, asin, "Title", "Book", 10 * n) for n, asin in enumerate("ABCDE", start=1)],
    )


def event(
    event_id,
    *,
    at=START,
    delay=0 * HOUR,
    review_id=None,
    asin="A",
    customer="c",
    day=DAY,
    rating=5,
):
    return (
        event_id,
        at,
        at + delay,
        review_id or event_id,
        asin,
        customer,
        day,
        rating,
    )


def sighting(event_id, asin, rank=1, *, at=START, group="Book"):
    return (event_id, at, at, asin, "Title", group, rank)


def test_keeps_first_product_record_by_file_name_regardless_of_arrival_order(
    spark, rig
):
    # The second record's category path is intentionally malformed.
    initial_files = {
        "b[1].txt": record("A", review_line("c1"), title="Later") + record("B", "|"),
        "c.txt": record("A"),
    }
    input_dir = write_dump(rig.folder / "dump", initial_files)
    with stop_at_commit(after_publishing=True):
        rig.run(intake.ingest_dump_files, watch_dump_files(spark, input_dir))
    write_dump(
        rig.folder / "dump", {"a.txt": record("A", review_line("c2"), title="Earlier")}
    )
    store = rig.run(intake.ingest_dump_files, watch_dump_files(spark, input_dir))

    assert collect_sorted_rows(store["dump_product"]) == [
        ("A", "a.txt", 1, "Earlier", "Book", None, 3, 2)
    ]
    assert collect_sorted_rows(
        intake.DUMP_REVIEWS.read(store), "review_id", "customer_id"
    ) == [(1, "c1"), (2, "c2")]
    assert collect_sorted_rows(
        intake.DUMP_QUARANTINE.read(store), "file_name", "record_no"
    ) == 5 * [("b[1].txt", 2)]


def test_routes_each_event_exactly_once(rig, product):
    first_batch = [event(1), event(1), event(2, day=None, asin="X")]
    second_batch = [event(3, asin="X" * 21), event(4, asin="X")]
    events_df = rig.feed(
        "review_feed", first_batch, second_batch, [event(5, asin=None), *first_batch]
    )
    rig.run_with_stops(intake.take_in_reviews, events_df, product)
    store = rig.run(
        intake.take_in_reviews, rig.feed("review_feed", [event(4, asin="X")]), product
    )

    assert collect_sorted_rows(intake.ACCEPTED_REVIEWS.read(store), "event_id") == [
        (1,),
        (5,),
    ]
    rejected = collect_sorted_rows(
        intake.REJECTED_REVIEWS.read(store), "event_id", "status"
    )
    assert rejected == [(2, "no_date"), (3, "too_long"), (4, "unknown_product")]


def test_product_stats_reflect_review_reassigned_to_another_product(spark, rig):
    reviews_df = make_df(
        spark,
        "review",
        [(1, "A", "c", DAY, 1), (2, "B", "c", DAY, 2), (3, "B", "c", DAY, None)],
    )
    update_event = event(10, at=START + HOUR, review_id=1, asin="B", rating=4)
    events_df = rig.feed(
        "review_feed",
        [update_event, event(11, review_id=7, asin="C")],
        [event(12, review_id=1, asin="D"), update_event],
        [event(13, review_id=7, asin=None), event(14, asin="E", rating=None)],
    )
    stats_df = rig.run_with_stops(ratings.keep_product_stats, events_df, reviews_df)[
        "product_stats"
    ]
    assert collect_sorted_rows(
        stats_df, "asin", "n_reviews", "n_low_reviews", "avg_rating"
    ) == [("B", 3, 1, 3.0), ("E", 1, 0, None)]


def test_lateness_is_evaluated_per_event_not_per_batch(rig, product):
    clock_skewed_event = event(1, at=START + WEEK, delay=-WEEK)
    events_df = rig.feed(
        "review_feed",
        [clock_skewed_event, event(2, asin="unknown")],
        [event(3, at=START + 23 * HOUR, rating=2), clock_skewed_event],
        [
            event(4, at=START + 12 * HOUR, delay=24 * HOUR),
            event(5, at=START + 12 * HOUR, delay=24 * HOUR + MINUTE),
        ],
    )
    daily_ratings_df = rig.run_with_stops(
        activity.keep_daily_group_ratings, events_df, product
    )["daily_group_ratings"]
    assert collect_sorted_rows(
        daily_ratings_df, "event_date", "n_reviews", "avg_rating"
    ) == [(DAY, 2, 3.5), (DAY + WEEK, 1, 5.0)]


def test_late_event_merges_sessions_and_expired_sessions_close(rig):
    events_df = rig.feed(
        "review_feed",
        [
            event(1),
            event(2, at=START + HOUR),
            event(3, at=START + 91 * MINUTE),
            event(4, customer=None),
        ],
        [event(5, at=START + 30 * MINUTE, delay=24 * HOUR, rating=1)],
        [event(6, at=START + WEEK)],
    )
    store = rig.run_with_stops(activity.keep_sessions, events_df)
    assert collect_sorted_rows(activity.CLOSED_SESSIONS.read(store)) == [
        ("c", START, START + HOUR, 3, 1),
        ("c", START + 91 * MINUTE, START + 91 * MINUTE, 1, 0),
    ]
    assert collect_sorted_rows(activity.OPEN_SESSIONS.read(store)) == [
        ("c", START + WEEK, START + WEEK, 1, 0)
    ]


def test_customer_reenters_top_k_with_full_review_count(rig, product):
    events_df = rig.feed(
        "review_feed",
        [event(1), event(2), event(3, customer=None)],
        [event(4, customer=None), event(5, review_id=1, asin="B")],
        [event(6, customer=None), event(7, asin="unknown")],
    )
    store = rig.run_with_stops(leaders.keep_top_reviewers, events_df, product, k=1)
    assert collect_sorted_rows(leaders.TOP_REVIEWERS.read(store)) == [
        ("Book", 1, None, 3)
    ]


def test_top_sellers_are_refilled_when_reserve_is_exhausted(rig, product):
    events_df = rig.feed(
        "product_feed",
        [sighting(1, "A", 45, at=START + HOUR)],
        [sighting(2, "B", None), sighting(3, "A", 1), sighting(4, "E", group=None)],
        [sighting(5, "C", 5, group="Toy")],
    )
    store = rig.run_with_stops(
        leaders.keep_top_sellers, events_df, product, k=2, reserve=1
    )
    assert collect_sorted_rows(leaders.TOP_SELLERS.read(store)) == [
        ("Book", 1, "D", 40),
        ("Book", 2, "A", 45),
        ("Toy", 1, "C", 5),
    ]


def test_pending_review_matches_earliest_product_event_in_window_even_if_late(
    rig, product
):
    review_events_df = rig.feed(
        "review_feed",
        [event(1, asin="X"), event(2, asin="Y"), event(3), event(4, asin=None)],
        [event(1, asin="X")],
        [event(5, asin="X", at=START + HOUR)],
    )
    product_events_df = rig.feed(
        "product_feed",
        [sighting(1, "Y", at=START + WEEK + MINUTE)],
        [sighting(2, "X", at=START + WEEK)],
        [
            sighting(4, "X", at=START - WEEK),
            sighting(3, "X", at=START - WEEK, group=None),
        ],
    )
    store = rig.run_with_stops(
        awaiting.match_reviews_to_products, review_events_df, product_events_df, product
    )
    matches = collect_sorted_rows(
        store["held_review"], "event_id", "product_event_id", "group_name"
    )
    assert matches == [(1, 3, None), (2, None, None), (5, 2, "Book")]


def test_product_stats_have_one_current_row_per_product_after_each_batch(spark, rig):
    reviews_df = make_df(
        spark, "review", [(1, "A", "c", DAY, 1), (1_000_000, "A", "c", DAY, 3)]
    )
    batches = [
        [],
        [event(1, asin="B")],
        [event(2, review_id=1_000_000, asin="B", rating=2)],
    ]
    for batch, expected in zip(
        batches, ([("A", 2, 2.0)], [("A", 1, 3.0), ("B", 1, 5.0)], [("B", 2, 3.5)])
    ):
        store = rig.run(
            ratings.keep_product_stats, rig.feed("review_feed", batch), reviews_df
        )
        assert (
            collect_sorted_rows(
                store["product_stats"], "asin", "n_reviews", "avg_rating"
            )
            == expected
        )


@pytest.mark.parametrize(
    "job",
    [
        ratings.keep_product_stats,
        ratings.keep_rating_trend,
        intake.take_in_reviews,
        activity.keep_daily_group_ratings,
        leaders.keep_top_reviewers,
        awaiting.match_reviews_to_products,
    ],
)
def test_batch_does_not_shuffle_static_table_with_broadcast_disabled(
    cluster_like, rig, job
):
    static_df = cluster_like.range(20_000).selectExpr(
        "id AS review_id",
        "string(id) AS asin",
        "'Book' AS group_name",
        "curdate() AS review_date",
        "3 AS rating",
    )
    product_streams = (
        [rig.feed("product_feed")] if job is awaiting.match_reviews_to_products else []
    )
    rig.run(
        job, rig.feed("review_feed", [event(1, asin="1")]), *product_streams, static_df
    )
    prior_stages = get_shuffle_write_rows(cluster_like)
    rig.run(
        job,
        rig.feed("review_feed", [event(n, asin=str(n)) for n in range(2, 12)]),
        *product_streams,
        static_df,
    )
    assert (
        0
        < sum(
            n_rows
            for stage, n_rows in get_shuffle_write_rows(cluster_like).items()
            if stage not in prior_stages
        )
        < 500
    )
