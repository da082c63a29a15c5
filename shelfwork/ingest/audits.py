"""Pre-load audits that report what a load would reject, drop or change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from shelfwork.functions.text import tokens
from shelfwork.ingest import extract, normalize
from shelfwork.ingest.dump import RECORD_KEY, Dump
from shelfwork.operators.joins import anti_join
from shelfwork.operators.ranking import first_per_key
from shelfwork.schema import PRODUCT_FIELDS


def find_record_faults(dump: Dump) -> DataFrame:
    """Return one row per invalid record and failed validation rule."""
    return dump.faulty_records.selectExpr(
        *RECORD_KEY, "asin", "explode(faults) AS fault"
    )


def quarantined_lines(dump: Dump) -> DataFrame:
    """Return the raw lines of invalid records. The dump must be parsed with ``keep_raw_lines``."""
    return dump.lines_of(dump.faulty_records, "faults").select(
        *RECORD_KEY, "faults", "line_no", "line"
    )


def file_accounts(dump: Dump, stored_products: DataFrame | None = None) -> DataFrame:
    """Count each file's records by load outcome: discontinued, quarantined, new product or duplicate."""
    new_products = dump.sound_records.groupBy("asin").agg(
        expr("min(file_name) AS file_name")
    )
    if stored_products is not None:
        new_products = anti_join(new_products, stored_products, "asin")
    file_counts = dump.records.groupBy("file_name").agg(
        expr("count(*) AS n_records"),
        expr("count_if(status = 'discontinued') AS n_discontinued"),
        expr("count_if(status = 'faulty') AS n_quarantined"),
        expr("count_if(status = 'sound') AS n_sound"),
        expr("sum(if(status = 'sound', n_reviews, 0)) AS n_reviews"),
    )
    return file_counts.join(
        new_products.groupBy("file_name").count(), "file_name", "left"
    ).selectExpr(
        "file_name",
        "n_records",
        "n_discontinued",
        "n_quarantined",
        "coalesce(count, 0) AS n_products",
        "n_sound - coalesce(count, 0) AS n_repeated",
        "n_reviews",
    )


def category_conflicts(dump: Dump) -> DataFrame:
    """Find categories with conflicting names or parents, or whose loaded parent is the leaf of another path."""
    paths = extract.path_lines(dump).groupBy("text").count()
    variants = (
        extract.path_segments(paths)
        .groupBy("category_id")
        .agg(
            expr("sum(count) AS n_sightings"),
            expr("count(DISTINCT name) AS n_names"),
            expr("count(DISTINCT struct(path_parent_id)) AS n_parents"),
        )
    )
    first_occurrences = normalize.get_first_category_occurrences(dump).selectExpr(
        "category_id", "path_parent_id", "parent_id AS loaded_parent_id"
    )
    return variants.join(first_occurrences, "category_id").filter(
        "n_names > 1 OR n_parents > 1 OR path_parent_id IS DISTINCT FROM loaded_parent_id"
    )


def unresolved_similar(dump: Dump) -> DataFrame:
    """Return the similar ASINs that a load would drop, with the reason, mention count and source product count."""
    mentions = (
        extract.similar_mentions(dump)
        .groupBy("similar_asin")
        .agg(expr("count(*) AS n_mentions"), expr("count(DISTINCT asin) AS n_sources"))
    )
    targets = dump.records.groupBy(expr("asin AS similar_asin")).agg(
        expr("any(status = 'sound') AS loaded"),
        expr("if(any(status = 'discontinued'), 'discontinued', 'faulty') AS reason"),
    )
    return (
        mentions.join(targets, "similar_asin", "left")
        .filter("loaded IS NOT TRUE")
        .selectExpr(
            "similar_asin",
            "coalesce(reason, 'unknown') AS reason",
            "n_mentions",
            "n_sources",
        )
    )


def declared_count_mismatches(dump: Dump) -> DataFrame:
    """Find records whose declared and actual similar ASIN, path or review counts differ, e.g. due to truncation."""
    token_columns = {
        name: tokens(f"{name}_line")
        for name in ("similar", "path_count", "review_count")
    }
    counts = dump.sound_records.withColumns(token_columns).selectExpr(
        *RECORD_KEY,
        "asin",
        """stack(3,
            'similar', get(similar, 1), bigint(size(similar_asins)),
            'categories', get(path_count, 1), n_category_paths,
            'reviews', get(review_count, int(nullif(array_position(review_count, 'downloaded:'), 0))), n_reviews
        ) AS (field, declared, n_found)""",
    )
    return (
        counts.filter("declared RLIKE '^[0-9]{1,18}$'")
        .selectExpr(
            *RECORD_KEY,
            "asin",
            "field",
            "try_cast(declared AS bigint) AS n_declared",
            "n_found",
        )
        .filter("n_declared != n_found")
    )


def diff_against_catalog(dump: Dump, product: DataFrame) -> DataFrame:
    """Return the products that a full refresh from this dump would add, remove or change, with old and new values."""
    incoming = first_per_key(
        dump.sound_records.select(*RECORD_KEY, "asin", *PRODUCT_FIELDS),
        ["asin"],
        RECORD_KEY,
    )
    old = product.select("asin", struct(*PRODUCT_FIELDS).alias("old"))
    new = incoming.select("asin", struct(*PRODUCT_FIELDS).alias("new"))
    return (
        old.join(new, "asin", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "asin",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in PRODUCT_FIELDS
                for side in ("old", "new")
            ),
        )
    )
