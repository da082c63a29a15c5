"""Repair a catalog by quarantining rows that violate a constraint, along with their dependent rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.maintenance.constraints import RULES
from shelfwork.operators.hierarchy import build_ancestor_paths
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize
from shelfwork.sources.store import Store

_ID_COLUMNS = {
    "product": "product_id",
    "review": "review_id",
    "category": "category_id",
    "product_category": "category_id",
    "product_similar": "NULL",
}


def repair_catalog(store: Store) -> Store:
    """Move invalid rows from the five catalog tables to ``<table>_quarantine`` in a single commit.

    A row is quarantined under the first ``rule_name`` that applies: a length limit, a self-edge, a reference to a
    missing or quarantined row, or a duplicate key (the lowest id is kept). Nulls and category cycles are not
    treated as violations. Quarantine tables are appended to, so they retain rows from earlier repairs.
    """
    validated: dict[str, DataFrame] = {}
    for name, rules in RULES.items():
        df, columns = store[name], store[name].columns
        checks = [
            (rule, condition)
            for (_, rule), condition in rules.row_checks().items()
            if rule != "not_null"
        ]
        for column, target in rules.foreign_keys.items():
            valid_keys = (
                _drop_orphan_categories(df)
                if target == name
                else validated[target].filter("rule_name IS NULL")
            )
            valid_keys = valid_keys.selectExpr(
                f"{RULES[target].primary_key[0]} AS {column}", f"true AS knows_{column}"
            )
            df = spread_join(
                df, valid_keys, column, "left", by=columns, keys_like=store[name]
            )
            checks.append(
                ("foreign_key", f"{column} IS NOT NULL AND knows_{column} IS NULL")
            )
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{rule}'" for rule, condition in checks
        )
        df = materialize(
            df.selectExpr(*columns, f"CASE {when_clauses} END AS rule_name")
        )
        validated[name] = _flag_duplicates(df, rules.primary_key)

    return store.stage(
        {
            name: df.filter("rule_name IS NULL").drop("rule_name")
            for name, df in validated.items()
        },
        appended={
            f"{name}_quarantine": df.filter("rule_name IS NOT NULL")
            for name, df in validated.items()
        },
    ).commit()


def list_quarantined_rows(store: Store) -> DataFrame:
    """Return the rows quarantined by the last repair as ``(table_name, rule_name, id, asin, similar_asin)``."""
    quarantined = (
        store.last_written(f"{name}_quarantine").selectExpr(
            "*", f"'{name}' AS table_name", f"{id_column} AS id"
        )
        for name, id_column in _ID_COLUMNS.items()
    )
    return union_all(*quarantined).select(
        "table_name", "rule_name", "id", "asin", "similar_asin"
    )


def _drop_orphan_categories(category: DataFrame) -> DataFrame:
    """Return the ids of categories whose ancestor path does not end at a missing parent."""
    children = category.filter("parent_id IS NOT NULL")
    parents = category.selectExpr("category_id AS parent_id")
    orphans = spread_join(children, parents, "parent_id", "left_anti", by="category_id")
    roots = build_ancestor_paths(category).selectExpr(
        "category_id", "element_at(path, -1) AS top"
    )
    valid_categories = spread_join(
        roots,
        orphans.selectExpr("category_id AS top"),
        "top",
        "left_anti",
        by="category_id",
    )
    return valid_categories.select("category_id").distinct()


def _flag_duplicates(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Flag duplicate keys among otherwise valid rows, except the first row per key, ordered by the first column."""
    is_candidate = " AND ".join(
        ["rule_name IS NULL", *(f"{column} IS NOT NULL" for column in key)]
    )
    if df.filter(is_candidate).groupBy(*key).count().filter("count > 1").isEmpty():
        return df
    numbered = number_rows(df, [*key, "rule_name"], df.columns[:1])
    rule_name = expr(f"if({is_candidate} AND place > 1, 'primary_key', rule_name)")
    return numbered.withColumn("rule_name", rule_name).drop("place")
