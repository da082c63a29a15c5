"""Append-only incremental loading of dump files into a catalog.

A run appends to the five catalog tables and to the ``ledger`` of processed files in one atomic commit. After
an interruption, a file is either in the ledger with all of its rows or absent with none, so reruns are idempotent.
Edges whose target product has not arrived yet are held in ``pending_similar``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.ingest import audits, normalize
from shelfwork.ingest.dump import Dump, parse_dump
from shelfwork.ingest.extract import ParentScope, path_lines
from shelfwork.operators.concurrent import map_concurrently
from shelfwork.operators.joins import anti_join
from shelfwork.operators.numbering import get_max_id
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize
from shelfwork.plans import ledger
from shelfwork.sources.dump_files import (
    DEFAULT_ENCODING,
    list_dump_files,
    read_dump_files,
)
from shelfwork.sources.store import Store


def load_deliveries(
    spark: SparkSession,
    dump_path: str,
    catalog_path: str,
    *,
    quarantine: bool = False,
    parent_scope: ParentScope = "record",
    encoding: str = DEFAULT_ENCODING,
) -> Store:
    """Load the files at ``dump_path`` that are not in the ledger yet, rejecting any file with an invalid record.

    With ``quarantine``, only the invalid records are quarantined, and previously rejected files are retried. No other
    files are read. If files arrive in name order, the resulting tables match a full load of the same files.
    """
    store = Store.open(spark, catalog_path)
    available_files = list_dump_files(spark, dump_path)
    pending_names = ledger.find_pending_files(
        store, available_files, retry_refused=quarantine
    )
    if not pending_names and "ledger" in store:
        return store

    lines = read_dump_files(
        spark, [available_files[name] for name in pending_names], encoding
    )
    if quarantine:
        return merge_deliveries(store, lines, parent_scope=parent_scope)
    dump = parse_dump(lines)
    rejected = dump.faulty_records.selectExpr(
        "file_name", "'refused' AS status"
    ).distinct()
    files = (
        ledger.to_files_df(spark, pending_names)
        .join(rejected, "file_name", "left")
        .fillna("loaded", ["status"])
    )
    # Duplicate records at the end of the previous run may have consumed ids beyond the largest stored id.
    last_product_id = max(
        store.notes.get("last_product_id", 0),
        get_max_id(store.get("product"), "product_id"),
    )
    return _append(
        store, dump.without_files(rejected), files, last_product_id, parent_scope
    )


def merge_deliveries(
    store: Store, lines: DataFrame, *, parent_scope: ParentScope = "record"
) -> Store:
    """Merge the valid records from the dump ``lines`` and append the invalid ones to ``quarantine``.

    Files marked as loaded in the ledger are skipped.
    """
    dump = parse_dump(lines, keep_raw_lines=True).without_files(
        store.get("ledger").filter("status = 'loaded'")
    )
    files = dump.records.selectExpr("file_name", "'loaded' AS status").distinct()
    staged = store.stage(appended={"quarantine": audits.quarantined_lines(dump)})
    return _append(
        staged,
        dump,
        files,
        get_max_id(store.get("product"), "product_id"),
        parent_scope,
    )


def list_inserted_rows(store: Store) -> DataFrame:
    """Return the rows that the last run inserted into the five catalog tables as ``(table_name, asin, id, detail)``."""
    projections = {
        "product": ("asin", "product_id AS id", "title AS detail"),
        "review": ("asin", "review_id AS id", "customer_id AS detail"),
        "category": ("category_id AS id", "name AS detail"),
        "product_category": ("asin", "category_id AS id"),
        "product_similar": ("asin", "similar_asin AS detail"),
    }
    return union_all(
        *(
            store.last_written(name).selectExpr(f"'{name}' AS table_name", *cols)
            for name, cols in projections.items()
        )
    )


def _append(
    store: Store,
    dump: Dump,
    files: DataFrame,
    last_product_id: int,
    parent_scope: ParentScope,
) -> Store:
    def filter_new(table_name: str, df: DataFrame, *keys: str) -> DataFrame:
        return anti_join(df, store.get(table_name), keys)

    run_no = store.notes.get("run_no", 0) + 1
    last_review_id = get_max_id(store.get("review"), "review_id")
    records, paths = map_concurrently(
        store.spark,
        materialize,
        (normalize.with_record_offsets(dump), path_lines(dump)),
    )
    staged = store.stage(
        appended={
            "product": filter_new(
                "product", normalize.products(records, last_product_id), "asin"
            ),
            "review": normalize.reviews(dump, records, last_review_id),
            "category": filter_new(
                "category",
                normalize.categories(dump, parent_scope, paths),
                "category_id",
            ),
            "product_category": filter_new(
                "product_category",
                normalize.category_links(paths),
                "asin",
                "category_id",
            ),
            "ledger": ledger.build_entries(
                files,
                audits.file_accounts(dump, store.get("product")),
                run_no,
                last_review_id,
            ),
        }
    )

    candidate_edges = union_all(
        normalize.listed_similar(dump), store.get("pending_similar")
    ).distinct()
    new_edges = materialize(
        filter_new("product_similar", candidate_edges, "asin", "similar_asin")
    )
    staged = staged.stage(
        {"pending_similar": normalize.dangling_similar(new_edges, staged["product"])},
        appended={
            "product_similar": normalize.resolvable_similar(
                new_edges, staged["product"]
            )
        },
    )
    return staged.noting(
        run_no=run_no, last_product_id=last_product_id + dump.sound_records.count()
    ).commit()
