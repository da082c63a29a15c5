"""Full refresh: atomically load dump files into the five validated catalog tables."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from shelfwork.ingest import audits, normalize
from shelfwork.ingest.dump import parse_dump
from shelfwork.ingest.extract import ParentScope
from shelfwork.maintenance.constraints import build_independent_checks
from shelfwork.operators.concurrent import map_concurrently
from shelfwork.operators.ranking import union_all
from shelfwork.plans import ledger
from shelfwork.schema import CATALOG_TABLES
from shelfwork.sources.dump_files import (
    DEFAULT_ENCODING,
    LoadRefused,
    list_dump_files,
    read_dump_files,
)
from shelfwork.sources.store import Store

MAX_ERRORS_IN_MESSAGE = 10

_CHECKSUM_EXPRESSIONS = {
    "product": "sum(product_id)",
    "review": "sum(helpful)",
    "category": "sum(parent_id)",
    "product_category": "sum(category_id)",
    "product_similar": "count(DISTINCT similar_asin)",
}


def load_catalog(
    spark: SparkSession,
    dump_path: str,
    catalog_folder: str,
    *,
    quarantine: bool = False,
    parent_scope: ParentScope = "record",
    encoding: str = DEFAULT_ENCODING,
) -> Store:
    """Replace the catalog with the content of the dump files at ``dump_path``.

    Any invalid record raises ``LoadRefused``. With ``quarantine``, the raw text of invalid records is written
    to the ``quarantine`` table instead, and ``file_accounts`` summarizes the outcome of all records.
    In both modes, the staged tables must pass all constraints before they are published. The load also
    initializes the ledger and the pending edges used by subsequent deliveries.
    """
    store = Store.open(spark, catalog_folder).emptied()
    dump_files = list_dump_files(spark, dump_path)
    if not dump_files:
        raise LoadRefused(f"there is no dump file at {dump_path}")
    dump = parse_dump(
        read_dump_files(spark, dump_files.values(), encoding), keep_raw_lines=quarantine
    )
    n_valid, n_invalid = dump.records.selectExpr(
        "count_if(status = 'sound')", "count_if(status = 'faulty')"
    ).first()
    if n_invalid and not quarantine:
        errors = audits.find_record_faults(dump)
        _raise_on_errors(
            errors.orderBy(*errors.columns).take(MAX_ERRORS_IN_MESSAGE),
            "the dump holds faulty records",
        )

    def build_audit_tables() -> dict[str, DataFrame]:
        files = ledger.to_files_df(spark, dump_files).selectExpr(
            "file_name", "'loaded' AS status"
        )
        stats = audits.file_accounts(dump)
        quarantine_tables = (
            {"quarantine": audits.quarantined_lines(dump), "file_accounts": stats}
            if quarantine
            else {}
        )
        return {"ledger": ledger.build_entries(files, stats), **quarantine_tables}

    staged = store.stage_results(
        partial(normalize.category_tables, dump, parent_scope),
        partial(normalize.record_tables, dump),
        partial(normalize.edge_tables, dump),
        build_audit_tables,
    )
    checks = build_independent_checks({name: staged[name] for name in CATALOG_TABLES})
    check_results = chain.from_iterable(
        map_concurrently(spark, lambda check: check().collect(), checks)
    )
    _raise_on_errors(
        sorted(result for result in check_results if result.n_violations),
        "the tables break constraints",
    )
    return staged.noting(run_no=1, last_product_id=n_valid).commit()


def control_totals(store: Store) -> DataFrame:
    """Return each table's publication status, row count and checksum, for reconciling two loads."""
    totals = (
        store.get(name).selectExpr(
            f"'{name}' AS table_name",
            f"{name in store} AS loaded",
            "count(*) AS n_rows",
            f"coalesce({checksum_expr}, 0) AS control_total",
        )
        for name, checksum_expr in _CHECKSUM_EXPRESSIONS.items()
    )
    return union_all(*totals)


def _raise_on_errors(errors: list[Row], summary: str) -> None:
    if examples := errors[:MAX_ERRORS_IN_MESSAGE]:
        raise LoadRefused(
            "\n  ".join(
                [f"{summary}, among them:", *(str(row.asDict()) for row in examples)]
            )
        )
