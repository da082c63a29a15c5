"""Ingest jobs that read raw dump text from a folder's ``dump_line`` and ``delivery_line`` tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.ingest import audits, extract, normalize
from shelfwork.ingest.dump import RECORD_KEY, Dump, parse_dump
from shelfwork.sources.dump_files import dump_from_table
from shelfwork.sources.store import read_tables


def _read_dump(spark: SparkSession, folder: str, table: str = "dump_line") -> Dump:
    return parse_dump(dump_from_table(*read_tables(spark, folder, table)))


def drop_discontinued(spark: SparkSession, folder: str) -> DataFrame:
    """The records that remain once discontinued products are left out."""
    return extract.record_index(
        extract.drop_discontinued(_read_dump(spark, folder).records)
    ).drop("discontinued")


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the header fields of every valid record, including duplicates."""
    records = _read_dump(spark, folder).sound_records
    return records.select(
        *RECORD_KEY, "source_id", "asin", "title", "group_name", "sales_rank"
    )


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute category path and review statistics for every valid record."""
    return extract.product_stats(
        _read_dump(spark, folder).sound_records, *RECORD_KEY, "asin"
    )


def extract_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every similar-product reference, whether or not its target exists."""
    return extract.similar_mentions(_read_dump(spark, folder))


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every review line with its position in the dump."""
    return extract.review_lines(_read_dump(spark, folder))


def extract_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every category path segment as it appears in its product record."""
    segments = extract.path_segments(extract.path_lines(_read_dump(spark, folder)))
    return segments.drop("path_seq", "path_parent_id")


def category_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return every path segment with the parent implied by that occurrence."""
    dump = _read_dump(spark, folder)
    segments = extract.path_segments(extract.path_lines(dump))
    return extract.with_parent_ids(dump, segments).drop("path_seq", "path_parent_id")


def leaf_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaf category of every path, including duplicates."""
    return extract.leaf_categories(_read_dump(spark, folder))


def parse_nested_products(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid record into one nested row."""
    return extract.nested_products(_read_dump(spark, folder))


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product table from the dump."""
    return normalize.products(normalize.with_record_offsets(_read_dump(spark, folder)))


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review table from the dump."""
    dump = _read_dump(spark, folder)
    return normalize.reviews(dump, normalize.with_record_offsets(dump))


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category hierarchy from the dump."""
    return normalize.categories(_read_dump(spark, folder))


def load_categories_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category hierarchy with parents scoped to each path, so a path's root has no parent."""
    return normalize.categories(_read_dump(spark, folder), "path")


def load_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product-category links from the dump."""
    return normalize.category_links(extract.path_lines(_read_dump(spark, folder)))


def load_similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the similar-product edges whose target is also in the dump."""
    return normalize.similar_edges(_read_dump(spark, folder))


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return every delivered record that would fail a load, with its validation errors."""
    return audits.find_record_faults(_read_dump(spark, folder, "delivery_line"))


def category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories with conflicting definitions in the dump."""
    return audits.category_conflicts(_read_dump(spark, folder))


def unresolved_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Find the unresolved similar-product targets that are dropped when the dump is loaded."""
    return audits.unresolved_similar(_read_dump(spark, folder))


def declared_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose declared counts differ from their actual counts."""
    return audits.declared_count_mismatches(_read_dump(spark, folder))


def diff_dump_against_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes that a full refresh from the dump would make to the stored products."""
    return audits.diff_against_catalog(
        _read_dump(spark, folder), *read_tables(spark, folder, "product")
    )
