"""Command-line interface. Each subcommand is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwork.maintenance import cascades, constraints, derived, upserts
from shelfwork.maintenance.history import publish_product_history
from shelfwork.maintenance.repair import repair_catalog, list_quarantined_rows
from shelfwork.plans import deliveries
from shelfwork.plans.dump_export import export_dump
from shelfwork.plans.export import dump_to_reports, export_reports
from shelfwork.plans.load import LoadRefused, control_totals, load_catalog
from shelfwork.reports.queries import DEFAULT_ASIN
from shelfwork.schema import CATALOG_TABLES
from shelfwork.session import build_session
from shelfwork.sources.dump_files import (
    DEFAULT_ENCODING,
    EXPORTED_DUMP,
    watch_dump_files,
)
from shelfwork.sources.feeds import read_feed, stream_feed
from shelfwork.sources.store import Store
from shelfwork.streaming import activity, awaiting, intake, leaders, ratings
from shelfwork.streaming.live import LookupSource

QUERY_PACKAGES = (
    "reports",
    "ingest",
    "maintenance",
    "plans",
    "graph",
    "audiences",
    "sketches",
    "models",
)

UPSERTS = {"product": upserts.upsert_products, "review": upserts.upsert_reviews}
DELETES = {
    "products": cascades.delete_products,
    "categories": cascades.delete_categories,
}
REBUILDS = {
    "product-stats": derived.refresh_product_stats,
    "distinct-reviews": derived.collapse_repeated_reviews,
    "reviews-by-year": derived.publish_reviews_with_product,
}

# Streaming jobs and their inputs, in argument order. Tables are startup snapshots, except for ``latest_*`` inputs.
STREAMS = {
    "dump-ingest": (intake.ingest_dump_files, "dump_files"),
    "review-intake": (intake.take_in_reviews, "review_feed", "latest_product"),
    "product-stats": (ratings.keep_product_stats, "review_feed", "review"),
    "rating-trend": (ratings.keep_rating_trend, "review_feed", "review"),
    "daily-ratings": (
        activity.keep_daily_group_ratings,
        "review_feed",
        "latest_product",
    ),
    "sessions": (activity.keep_sessions, "review_feed"),
    "top-reviewers": (leaders.keep_top_reviewers, "review_feed", "latest_product"),
    "top-sellers": (leaders.keep_top_sellers, "product_feed", "product"),
    "awaiting-product": (
        awaiting.match_reviews_to_products,
        "review_feed",
        "product_feed",
        "product",
    ),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, folder)`` functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"shelfwork.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def load(
    spark: SparkSession,
    dump: str,
    catalog: str,
    quarantine: bool,
    parent_scope: str,
    encoding: str,
) -> None:
    """Replace the catalog with the content of a dump."""
    store = load_catalog(
        spark,
        dump,
        catalog,
        quarantine=quarantine,
        parent_scope=parent_scope,
        encoding=encoding,
    )
    control_totals(store).show()


def export(spark: SparkSession, catalog: str, output: str, asin: str) -> None:
    """Write the seven reports as CSV."""
    print(*export_reports(spark, catalog, asin, output), sep="\n")


def unload(spark: SparkSession, catalog: str, output: str) -> None:
    """Export the catalog as a reloadable dump."""
    store = export_dump(spark, catalog, output)
    for name in sorted(store.tables.keys() - {EXPORTED_DUMP}):
        for reason, count in sorted(store[name].groupBy("reason").count().collect()):
            print(
                f"left out {count} rows of {name.removesuffix('_quarantine')}: {reason}"
            )
    print(*store.paths(EXPORTED_DUMP))


def run(
    spark: SparkSession,
    dump: str,
    catalog: str,
    output: str,
    asin: str,
    parent_scope: str,
    encoding: str,
) -> None:
    """Load a dump and then export the reports."""
    print(
        *dump_to_reports(
            spark,
            dump,
            asin,
            catalog,
            output,
            parent_scope=parent_scope,
            encoding=encoding,
        ),
        sep="\n",
    )


def deliver(
    spark: SparkSession,
    dump: str,
    catalog: str,
    quarantine: bool,
    parent_scope: str,
    encoding: str,
) -> None:
    """Incrementally load new dump files into the catalog."""
    options = {
        "quarantine": quarantine,
        "parent_scope": parent_scope,
        "encoding": encoding,
    }
    store = deliveries.load_deliveries(spark, dump, catalog, **options)
    store["ledger"].orderBy(["run_no", "file_name"], ascending=[False, True]).show(
        truncate=False
    )


def upsert(spark: SparkSession, table: str, feed: str, catalog: str) -> None:
    """Upsert a feed of product or review updates into its table."""
    store = UPSERTS[table](
        Store.open(spark, catalog), read_feed(spark, feed, f"{table}_feed")
    )
    store[f"{table}_changes"].groupBy("action").count().show()


def delete(spark: SparkSession, kind: str, requests: str, catalog: str) -> None:
    """Delete the requested products or categories, cascading to all rows that reference them."""
    store = DELETES[kind](
        Store.open(spark, catalog), read_feed(spark, requests, "removal_request")
    )
    print(f"deleted {store[f'deleted_{kind}'].count()} {kind}")


def rebuild(spark: SparkSession, result: str, catalog: str) -> None:
    """Recompute a derived table from the stored tables."""
    print(f"published version {REBUILDS[result](Store.open(spark, catalog)).version}")


def history(spark: SparkSession, feed: str, catalog: str) -> None:
    """Publish the version history of the stored products from a feed of product updates."""
    store = publish_product_history(
        Store.open(spark, catalog), read_feed(spark, feed, "product_feed")
    )
    print(f"published {store['product_history'].count()} product versions")


def repair(spark: SparkSession, catalog: str) -> None:
    """Quarantine rows that violate a constraint, along with their dependent rows."""
    list_quarantined_rows(repair_catalog(Store.open(spark, catalog))).groupBy(
        "table_name", "rule_name"
    ).count().show()


def check(spark: SparkSession, catalog: str) -> int:
    """Report constraint violations in the catalog, and fail if there are any."""
    store = Store.open(spark, catalog)
    results = constraints.check_constraints(
        {name: store[name] for name in CATALOG_TABLES}
    ).collect()
    violations = sorted(row for row in results if row.n_violations)
    for table, column, rule, count in violations:
        print(f"{table}.{column} breaks {rule} in {count} rows")
    print(f"{len(violations)} of {len(results)} constraints are broken")
    return 1 if violations else 0


def query(
    spark: SparkSession, name: str, catalog: str, asin: str, save: str | None
) -> None:
    """Run one report, audit, graph job, estimate or model."""
    query_fn = discover_queries()[name]
    options = {"asin": asin} if "asin" in inspect.signature(query_fn).parameters else {}
    _save_or_show(query_fn(spark, catalog, **options), save)


def show(spark: SparkSession, stored: str, folder: str, save: str | None) -> None:
    """Read the current rows of a table in a catalog or in a stream's output."""
    _save_or_show(Store.open(spark, folder)[stored], save)


def superseded(spark: SparkSession, folder: str) -> None:
    """List the part folders that the current version no longer references, for cleanup by a retention job."""
    for path in Store.open(spark, folder).superseded_paths():
        print(path)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    catalog: str,
    output: str,
    every: str | None,
    batch_files: int | None,
) -> None:
    """Run a streaming job that updates a table as files arrive in the inbox folder."""

    def resolve_source(name: str) -> LookupSource:
        if name == "latest_product":
            return lambda: Store.open(spark, catalog)["product"]
        if name == "dump_files":
            return watch_dump_files(spark, f"{inbox}/dump", batch_files)
        if name in CATALOG_TABLES:
            return Store.open(spark, catalog)[name]
        return stream_feed(spark, f"{inbox}/{name}", name, batch_files)

    start_query, *input_names = STREAMS[job]
    start_query(*map(resolve_source, input_names), output, every).awaitTermination()


_WRITE_COMMANDS = (
    load,
    export,
    unload,
    run,
    deliver,
    upsert,
    delete,
    rebuild,
    history,
    repair,
    stream,
)
COMMANDS = (*_WRITE_COMMANDS, check, query, show, superseded)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    argument_specs = {
        "dump": {"help": "a dump file, or a folder or glob of them"},
        "catalog": {"help": "the catalog folder"},
        "output": {"help": "the folder to write to"},
        "folder": {"help": "a catalog folder, or the output folder of a stream"},
        "stored": {"metavar": "table", "help": "the name of a table in the folder"},
        "table": {"choices": UPSERTS},
        "feed": {"help": "a Parquet file or folder of events"},
        "kind": {"choices": DELETES},
        "requests": {
            "help": "a Parquet file or folder with the column asin or category_id"
        },
        "result": {"choices": REBUILDS},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "job": {"choices": STREAMS},
        "inbox": {
            "help": "a folder with those of dump/, review_feed/ and product_feed/ that the job reads"
        },
        "--asin": {
            "default": DEFAULT_ASIN,
            "help": "the product that reports 1 to 3 describe",
        },
        "--quarantine": {
            "action": "store_true",
            "help": "set faulty records aside and load the rest",
        },
        "--parent-scope": {
            "choices": ("record", "path"),
            "default": "record",
            "help": "whether a category's parent may come from the record's previous path",
        },
        "--encoding": {
            "default": DEFAULT_ENCODING,
            "help": "the character set of the dump",
        },
        "--save": {
            "metavar": "FOLDER",
            "help": "write all rows to a new Parquet folder in place of showing the first",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '1 minute' or the like",
        },
        "--batch-files": {
            "type": int,
            "metavar": "N",
            "help": "take at most this many files per batch",
        },
    }
    parser = argparse.ArgumentParser(
        prog="shelfwork", description="Product catalog and review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            flag = (
                parameter
                if parameter in argument_specs
                else f"--{parameter.replace('_', '-')}"
            )
            subparser.add_argument(flag, **argument_specs[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    try:
        return options.pop("command")(build_session(), **options) or 0
    except LoadRefused as error:
        print(f"load refused: {error}", file=sys.stderr)
        return 1
    except FileNotFoundError as error:
        print(f"not found: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(f"not found: {error.getMessageParameters()['path']}", file=sys.stderr)
        return 1


def _save_or_show(df: DataFrame, save: str | None) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show()
