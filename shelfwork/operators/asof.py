"""Forward as-of join that avoids a Cartesian product of a hot key's rows and events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import assign_range_blocks, running_counts
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, start: str, event_order: Sequence[str]
) -> DataFrame:
    """Add an ``event`` struct to each row: the first event for its key at or after ``start``, or null.

    ``start`` is a SQL expression over ``df`` that is comparable with the first column of ``event_order``.
    Both sides are sorted into one timeline, where a row that follows n events matches event n + 1.
    """
    time_col, *tiebreakers = event_order
    timeline = union_all(
        df.selectExpr(key, f"{start} AS time", "false AS is_event", "struct(*) AS row"),
        events.selectExpr(
            key,
            f"{time_col} AS time",
            "true AS is_event",
            "struct(*) AS event",
            *tiebreakers,
        ),
    )
    counted = running_counts(
        assign_range_blocks(timeline, key, "time", "is_event", *tiebreakers),
        [key],
        event_no="is_event",
    )
    left_rows = counted.filter("NOT is_event").selectExpr(
        key, "event_no + 1 AS event_no", "row"
    )
    numbered_events = materialize(
        counted.filter("is_event").select(key, "event_no", "event")
    )
    return spread_join(
        left_rows, numbered_events, [key, "event_no"], "left", by="row"
    ).select("row.*", "event")
