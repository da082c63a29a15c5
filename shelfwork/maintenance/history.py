"""Product version history (SCD Type 2), which preserves the values that the product table overwrites.

Consecutive states are matched by a self-join on row number, so no task has to hold all events for a hot key.
"""

from pyspark.sql import DataFrame

from shelfwork.maintenance.upserts import PRODUCT_REJECT_REASON
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.ranking import last_per_key, union_all
from shelfwork.operators.scratch import materialize
from shelfwork.schema import PRODUCT_FIELDS
from shelfwork.sources.store import Store


def publish_product_history(store: Store, feed: DataFrame) -> Store:
    """Overwrite ``product_history`` with each product's versions: its stored row, then every change in ``feed``.

    Among valid events with the same timestamp, the highest id is used. ``valid_from`` is null for a stored row,
    and ``valid_to`` is null for the current version. Run this before applying the feed to ``product``.
    """
    state_expr = f"struct({', '.join(PRODUCT_FIELDS)}) AS state"
    events = feed.filter(f"{PRODUCT_REJECT_REASON} IS NULL").selectExpr(
        "asin", "event_time AS valid_from", "event_id", state_expr
    )
    events = last_per_key(events, ["asin", "valid_from"], ["event_id"]).drop("event_id")
    states = _number_versions(
        union_all(events, store["product"].selectExpr("asin", state_expr))
    )
    previous_states = states.selectExpr(
        "asin", "place + 1 AS place", "state AS earlier"
    )
    changes = states.join(previous_states, ["asin", "place"], "left").filter(
        "NOT state <=> earlier"
    )

    versions = _number_versions(changes.drop("place", "earlier"))
    next_versions = versions.selectExpr(
        "asin", "place - 1 AS place", "valid_from AS valid_to"
    )
    history = versions.join(next_versions, ["asin", "place"], "left")
    history = history.selectExpr(
        "asin", "place AS version_no", "state.*", "valid_from", "valid_to"
    )
    return store.stage({"product_history": history}).commit()


def _number_versions(states: DataFrame) -> DataFrame:
    return number_rows(materialize(states), ["asin"], ["valid_from"])
