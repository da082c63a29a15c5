"""Integrity constraints for the catalog. Parquet does not enforce constraints, so a job validates them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.operators.ranking import union_all
from shelfwork.schema import MAX_GROUP_LENGTH, MAX_KEY_LENGTH

RULE_KEY = ("table_name", "column_name", "rule_name")
ALL_COLUMNS = "*"


@dataclass(frozen=True)
class TableRules:
    """Constraints on a single table. Nulls pass length and foreign key checks."""

    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    forbidden: Mapping[str, str] = field(default_factory=dict)

    def row_checks(self) -> dict[tuple[str, str], str]:
        """Map each row-level ``(column, rule)`` to the SQL predicate that matches its violations."""
        return {
            **{(name, "not_null"): f"{name} IS NULL" for name in self.not_null},
            **{
                (name, "max_length"): f"length({name}) > {limit}"
                for name, limit in self.max_length.items()
            },
            **{
                (ALL_COLUMNS, rule): condition
                for rule, condition in self.forbidden.items()
            },
        }


RULES = {
    "product": TableRules(
        primary_key=("asin",),
        not_null=("title", "group_name"),
        max_length={"asin": MAX_KEY_LENGTH, "group_name": MAX_GROUP_LENGTH},
    ),
    "category": TableRules(
        primary_key=("category_id",),
        not_null=("name",),
        foreign_keys={"parent_id": "category"},
    ),
    "product_category": TableRules(
        primary_key=("asin", "category_id"),
        max_length={"asin": MAX_KEY_LENGTH},
        foreign_keys={"asin": "product", "category_id": "category"},
    ),
    "product_similar": TableRules(
        primary_key=("asin", "similar_asin"),
        max_length={"asin": MAX_KEY_LENGTH, "similar_asin": MAX_KEY_LENGTH},
        foreign_keys={"asin": "product", "similar_asin": "product"},
        forbidden={"no_self_edge": "asin = similar_asin"},
    ),
    "review": TableRules(
        primary_key=("review_id",),
        not_null=("review_date",),
        max_length={"asin": MAX_KEY_LENGTH, "customer_id": MAX_KEY_LENGTH},
        foreign_keys={"asin": "product"},
    ),
}


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule in ``RULES``, with the number of violating rows in ``n_violations``."""
    return union_all(*(check() for check in build_independent_checks(tables)))


def build_independent_checks(
    tables: Mapping[str, DataFrame],
) -> list[Callable[[], DataFrame]]:
    """Return the checks that make up ``check_constraints``, which can be planned and run concurrently."""
    targets = sorted(
        {target for rules in RULES.values() for target in rules.foreign_keys.values()}
    )
    return [
        *(partial(_check_table_rules, name, tables[name]) for name in RULES),
        *(partial(_check_foreign_keys, target, tables) for target in targets),
    ]


def _check_table_rules(name: str, rows: DataFrame) -> DataFrame:
    """Check the primary key and all row-level rules with one scan and one shuffle."""
    key = RULES[name].primary_key
    checks = RULES[name].row_checks()
    counts_by_key = rows.groupBy(*key).agg(
        expr("count(*) AS n_rows"),
        *(
            expr(f"count_if({condition}) AS broken_{index}")
            for index, condition in enumerate(checks.values())
        ),
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    count_exprs = {
        (
            name,
            key[0] if len(key) == 1 else ALL_COLUMNS,
            "primary_key",
        ): f"n_rows - int({key_not_null})",
        **{(name, *rule): f"broken_{index}" for index, rule in enumerate(checks)},
    }
    return _count_violations(counts_by_key, count_exprs)


def _check_foreign_keys(target: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check all foreign keys that reference ``target`` with one shuffle.

    Partial aggregation reduces a hot key to one row per task.
    """
    (key,) = RULES[target].primary_key
    sources = [
        (name, column)
        for name in RULES
        for column, parent in RULES[name].foreign_keys.items()
        if parent == target
    ]
    values = union_all(
        tables[target].selectExpr(f"{key} AS value", "true AS is_key"),
        *(
            tables[name].selectExpr(f"{column} AS value", f"{i} AS source")
            for i, (name, column) in enumerate(sources)
        ),
    )
    reference_counts = (
        expr(f"count_if(source = {i}) AS n_{i}") for i in range(len(sources))
    )
    counts_by_value = values.groupBy("value").agg(
        expr("count(is_key) AS n_keys"), *reference_counts
    )
    unmatched = counts_by_value.filter("value IS NOT NULL AND n_keys = 0")
    return _count_violations(
        unmatched,
        {(*source, "foreign_key"): f"n_{i}" for i, source in enumerate(sources)},
    )


def _count_violations(
    rows: DataFrame, count_exprs: Mapping[tuple[str, str, str], str]
) -> DataFrame:
    """Return one row per rule with the sum of its SQL expression over ``rows``."""
    totals = ", ".join(
        f"struct('{table}', '{column}', '{rule}', coalesce(sum({count_expr}), 0))"
        for (table, column, rule), count_expr in count_exprs.items()
    )
    return (
        rows.selectExpr(f"array({totals}) AS totals")
        .selectExpr("inline(totals)")
        .toDF(*RULE_KEY, "n_violations")
    )
