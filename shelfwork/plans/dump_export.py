"""Export the catalog in dump format so that it can be delivered and loaded elsewhere.

The text format cannot represent every stored value. Rows that a load would reject, or that would not round-trip,
are excluded from the dump and quarantined with a reject reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, when, year

from shelfwork.functions.text import WHITESPACE, strip
from shelfwork.operators.joins import (
    N_ROWS,
    is_broadcastable,
    partition_count,
    sparse_join,
    spread_join,
)
from shelfwork.operators.numbering import EVERY_ROW, running_counts
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize, materialize_and_measure
from shelfwork.reports.categories import category_breadcrumbs
from shelfwork.schema import CATALOG_TABLES, MAX_GROUP_LENGTH, MAX_KEY_LENGTH
from shelfwork.sources import filesystem
from shelfwork.sources.dump_files import (
    DEFAULT_ENCODING,
    EXPORTED_DUMP,
    list_dump_files,
    read_dump_files,
    read_paragraphs,
)
from shelfwork.sources.store import Store, read_tables

# The sections of a record, in output order.
_FIELDS, _PATHS, _REVIEWS = range(3)

# Files that may contain a record with more than three times this many lines are read back line by line.
LONG_RECORD_LINES = 100_000

# Commit metadata key for an export's upper bound on the number of path and review lines per record.
_MAX_RECORD_LINES = "max_record_lines"


def export_dump(spark: SparkSession, catalog_folder: str, output_folder: str) -> Store:
    """Publish a catalog snapshot as Latin-1 dump files, ordered by product id, with no record split across files.

    The new dump atomically replaces any previous one in ``output_folder``, along with the ``<table>_quarantine``
    tables of rejected rows and their ``reason``. Loads and deliveries accept that folder as a dump.
    """
    product, review, category, links, edges = read_tables(
        spark, catalog_folder, *CATALOG_TABLES
    )
    checked_products = materialize(
        product.withColumn("reason", _product_reject_reason())
    )
    valid_products = checked_products.filter("reason IS NULL")
    breadcrumbs = _build_breadcrumbs(category)
    counts, max_record_lines = materialize_and_measure(
        _rows_per_asin(valid_products, review, links, edges),
        "max(n_products * (n_links + n_reviews))",
    )
    missing_asins = materialize(counts.filter("n_products = 0"))

    def flag_orphans(
        df: DataFrame, join_key: str, count_col: str, reason: str, by: str
    ) -> DataFrame:
        orphans = missing_asins.filter(f"{count_col} > 0").selectExpr(
            f"asin AS {join_key}", "true AS is_stray"
        )
        joined = sparse_join(
            df,
            orphans if is_broadcastable(missing_asins) else materialize(orphans),
            join_key,
            "left",
            by=by,
        )
        reject_reason = expr(f"if(is_stray OR {join_key} IS NULL, '{reason}', reason)")
        return joined.withColumn("reason", reject_reason).select(df.columns)

    edges = edges.withColumn(
        "reason", _first_reject_reason(self_similar=expr("asin = similar_asin"))
    )
    edges = materialize(
        flag_orphans(edges, "similar_asin", "n_targets", "no_target", "asin"),
        compression="zstd",
    )
    review = review.withColumn("reason", _review_reject_reason())
    unchecked_links = links.selectExpr("*", "string(NULL) AS reason")
    checked_links = flag_orphans(
        unchecked_links, "asin", "n_links", "no_product", "category_id"
    )
    checked_tables = {
        "product_similar": flag_orphans(
            edges, "asin", "n_sources", "no_product", "similar_asin"
        ),
        "product_category": _with_breadcrumbs(checked_links, breadcrumbs, links),
        "review": flag_orphans(review, "asin", "n_reviews", "no_product", "review_id"),
        "product": checked_products,
    }
    quarantined = {
        f"{name}_quarantine": df.filter("reason IS NOT NULL")
        for name, df in checked_tables.items()
    }

    edges, breadcrumbs, review = (
        df.filter("reason IS NULL") for df in (edges, breadcrumbs, review)
    )
    text = _render_dump(valid_products, edges, links, breadcrumbs, review, counts)
    store = Store.open(spark, output_folder).noting(
        **{_MAX_RECORD_LINES: max_record_lines}
    )
    return (
        store.stage(quarantined)
        .stage_text(EXPORTED_DUMP, text, DEFAULT_ENCODING)
        .commit()
    )


def read_record_lines(spark: SparkSession, dump_path: str) -> DataFrame:
    """Return each non-blank ``line`` of a dump, stripped, with its ``product_id`` and ``line_no`` within the record.

    In an export, blank lines only occur between records, so its files are read one record per row without a
    shuffle. Files containing a record that is too long for one row are read line by line instead.
    """
    files = list_dump_files(spark, dump_path)
    is_export = files and not filesystem.list_files(spark.sparkContext, dump_path)
    if not is_export:
        line_mode_files = set(files)
    elif (
        Store.open(spark, dump_path).notes.get(_MAX_RECORD_LINES, LONG_RECORD_LINES)
        < LONG_RECORD_LINES
    ):
        line_mode_files = set()
    else:
        line_mode_files = _files_with_long_records(
            read_dump_files(spark, files.values())
        )
    dfs = []
    if record_mode_paths := [
        path for name, path in files.items() if name not in line_mode_files
    ]:
        dfs.append(_explode_records(read_paragraphs(spark, record_mode_paths)))
    if line_mode_files or not files:
        dfs.append(
            _number_record_lines(
                read_dump_files(
                    spark, (files[name] for name in sorted(line_mode_files))
                )
            )
        )
    return union_all(*dfs)


def _files_with_long_records(lines: DataFrame) -> set[str]:
    """Return the names of exported files whose chunks without a blank line total ``LONG_RECORD_LINES`` or more."""
    lines = lines.withColumn(
        "stretch", expr(f"monotonically_increasing_id() div {LONG_RECORD_LINES}")
    )
    chunks = lines.groupBy("file_name", "block", "stretch")
    chunk_counts = chunks.agg(expr("if(any(line = ''), 0, count(*)) AS n_lines"))
    file_counts = chunk_counts.groupBy("file_name").agg(expr("sum(n_lines) AS n_lines"))
    return {
        row.file_name
        for row in file_counts.filter(f"n_lines >= {LONG_RECORD_LINES}").collect()
    }


def _explode_records(records: DataFrame) -> DataFrame:
    product_id = r"bigint(substr(substring_index(text, '\n', 1), 5)) AS product_id"
    records = records.selectExpr(product_id, "text")
    lines = records.selectExpr(
        "product_id", r"posexplode(split(text, '\n')) AS (index, line)"
    )
    return lines.select(
        "product_id", expr("index + 1L AS line_no"), strip("line").alias("line")
    )


def _number_record_lines(lines: DataFrame) -> DataFrame:
    lines = lines.withColumn("line", strip("line")).filter("line != ''")
    numbered = running_counts(
        lines, ["file_name"], place=EVERY_ROW, record_no="line LIKE 'Id:%'"
    )
    headers = numbered.filter("line LIKE 'Id:%'").select(
        "file_name",
        "record_no",
        strip(expr("substr(line, 4)")).try_cast("long").alias("product_id"),
        "place",
    )
    joined = spread_join(
        numbered,
        headers.withColumnRenamed("place", "first"),
        ["file_name", "record_no"],
        by="place",
    )
    return joined.selectExpr("product_id", "place - first + 1 AS line_no", "line")


def _rows_per_asin(
    product: DataFrame, review: DataFrame, links: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count the rows per asin in each table, to detect orphaned asins, hot keys and long records."""
    references = union_all(
        product.selectExpr("asin", "'products' AS kind"),
        review.selectExpr("asin", "'reviews' AS kind"),
        links.selectExpr("asin", "'links' AS kind"),
        edges.selectExpr(
            "stack(2, asin, 'sources', similar_asin, 'targets') AS (asin, kind)"
        ),
    )
    kinds = ("products", "reviews", "links", "sources", "targets")
    return references.groupBy("asin").agg(
        *(expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in kinds)
    )


def _key_counts_for_join(counts: DataFrame, count_col: str) -> DataFrame | None:
    """Return one table's key counts as ``keys_like`` for a join.

    Return None if ``counts`` is broadcastable, because its small size would be mistaken for the table's size.
    """
    return (
        None
        if is_broadcastable(counts)
        else counts.withColumnRenamed(count_col, N_ROWS)
    )


def _render_dump(
    product: DataFrame,
    product_similar: DataFrame,
    product_category: DataFrame,
    breadcrumbs: DataFrame,
    review: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Render the dump as sorted text fragments of one or more lines, keeping each record in a single partition."""
    targets = product_similar.groupBy("asin").agg(
        expr("sort_array(collect_set(similar_asin)) AS targets")
    )
    fields = product.join(targets, "asin", "left").selectExpr(
        "product_id",
        "asin",
        f"{_FIELDS} AS part",
        r"""concat_ws('\n', '', 'Id: ' || product_id, 'ASIN: ' || asin, '  title: ' || title, '  group: ' || group_name,
            concat_ws(' ', '  salesrank:', sales_rank),
            concat_ws(' ', '  similar:', size(coalesce(targets, array())), targets)) AS text""",
    )
    ids = materialize(product.select("asin", "product_id"))
    link_keys = _key_counts_for_join(counts, "n_links")
    review_keys = _key_counts_for_join(counts, "n_reviews")
    links = product_category.select("asin", "category_id")
    links = spread_join(
        links, ids, "asin", by="category_id", keys_like=link_keys
    ).distinct()
    paths = spread_join(
        links, breadcrumbs, "category_id", by="asin", keys_like=product_category
    ).selectExpr(
        "product_id",
        "asin",
        f"{_PATHS} AS part",
        "category_id AS place",
        "'   ' || breadcrumb AS text",
    )
    reviews = spread_join(
        review, ids, "asin", by="review_id", keys_like=review_keys
    ).selectExpr(
        "product_id",
        "asin",
        f"{_REVIEWS} AS part",
        "review_id AS place",
        """concat('    ', lpad(year(review_date), 4, '0'), '-', month(review_date), '-', day(review_date),
            ' customer: ', customer_id, ' rating: ', rating, ' votes: ', votes, ' helpful: ', helpful) AS text""",
    )
    fragments = union_all(fields, paths, reviews)
    n_files = (
        []
        if is_broadcastable(review) and is_broadcastable(product)
        else [partition_count(fragments)]
    )
    partitioned = fragments.repartitionByRange(*n_files, "product_id", "asin")
    return partitioned.sortWithinPartitions(
        "product_id", "asin", "part", "place", "text"
    ).select("text")


def _build_breadcrumbs(category: DataFrame) -> DataFrame:
    """Return each rooted category's ``breadcrumb``, with a reject ``reason`` if a category on its path is invalid."""
    reason = _first_reject_reason(
        bad_category_name=~_is_valid_field("name")
        | (col("name") == "")
        | col("name").contains("|"),
        bad_category_id=~col("category_id").between(0, 2**31 - 1),
    )
    return materialize(
        category_breadcrumbs(
            category.withColumn("reason", reason), F.min("reason").alias("reason")
        )
    )


def _with_breadcrumbs(
    checked_links: DataFrame, breadcrumbs: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``breadcrumb`` to ``checked_links``, filling in a null ``reason`` if the path is missing or invalid."""
    breadcrumbs = breadcrumbs.withColumnRenamed("reason", "path_fault")
    joined = spread_join(
        checked_links, breadcrumbs, "category_id", "left", by="asin", keys_like=links
    )
    reason = "coalesce(reason, if(root_id IS NULL, 'no_path', path_fault)) AS reason"
    return joined.selectExpr(*links.columns, "breadcrumb", reason)


def _product_reject_reason() -> Column:
    return _first_reject_reason(
        no_id=col("product_id").isNull(),
        bad_asin=~_is_valid_key("asin"),
        bad_title=~_is_valid_field("title"),
        bad_group=~_is_valid_field("group_name")
        | (length("group_name") > MAX_GROUP_LENGTH),
        bad_rank=expr("(sales_rank < 0) IS TRUE"),
    )


def _review_reject_reason() -> Column:
    return _first_reject_reason(
        bad_date=~year("review_date").between(1, 9999),
        bad_customer=~_is_valid_key("customer_id"),
        no_number=expr("rating IS NULL OR votes IS NULL OR helpful IS NULL"),
    )


def _first_reject_reason(**conditions: Column) -> Column:
    """Return the name of the first condition that is true or null."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(False), name)
            for name, condition in conditions.items()
        )
    )


def _is_valid_field(text: str) -> Column:
    """Check that the values in column ``text`` are Latin-1, with no line breaks or surrounding whitespace."""
    return ~col(text).rlike(r"[^\x00-\xFF]|[\r\n]") & (strip(text) == col(text))


def _is_valid_key(text: str) -> Column:
    return col(text).rlike(rf"\A[\x00-\xFF&&[^{WHITESPACE}]]{{1,{MAX_KEY_LENGTH}}}\z")
