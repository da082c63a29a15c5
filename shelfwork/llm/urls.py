"""Classify URLs against allow and block lists of any size, using only DataFrame functions.

A blocked Bloom filter built from the list rules out most URLs during the scan. Only candidate matches reach the exact
join, which removes the false positives.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

from shelfwork.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from shelfwork.llm.tasks import row_key
from shelfwork.operators.joins import is_broadcastable, spread_join
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that identify a campaign or a click rather than a page.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)(=|\z)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    block_respellings: bool = False,
    default: str = "allow",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Return ``pages`` (page_id, url) with each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A row of ``rules`` (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest rule wins; ties go to the longer host, then to "block". If no rule matches, the verdict is "block"
    when the URL is in ``blocked_urls`` (url), compared using ``canonicalize_url``, and ``default`` otherwise.
    ``block_respellings`` adds the pages blocked by a rule to that list, so that variants of their URLs with a port or
    a user name are blocked too.

    Every row gets its own result, including duplicates and rows with null ids. A URL that is null or has no "://" has
    an empty host and path and matches nothing. A rule without a host or verdict is ignored, and one without a path
    matches every path. Regardless of its length, a URL is looked up only at the depths that the rules use. Empty tables
    are supported, and other columns are ignored regardless of name.
    """
    urls = pages.select(
        row_key("page_id", "url"),
        "url",
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    best_rule_expr = "max(struct(length(rule), length(host), verdict = 'block', rule, verdict)) AS strongest"
    best_rules = (
        _match_rules(urls, rules, bits_per_key).groupBy("key").agg(expr(best_rule_expr))
    )
    classified = urls.join(
        best_rules.select("key", "strongest.rule", "strongest.verdict"), "key", "left"
    )

    block_lists = [] if blocked_urls is None else [blocked_urls]
    if block_lists or block_respellings:
        classified = materialize(classified)
        canonical = canonicalize_url("url").alias("canonical")
        block_lists += [classified.filter("verdict = 'block'")] * block_respellings
        blocked = materialize(
            union_all(*(df.select(canonical) for df in block_lists)).dropna().distinct()
        )
        hits = _join_lookup_table(
            classified.filter("rule IS NULL").select("key", canonical),
            blocked,
            ["canonical"],
            bits_per_key,
        )
        classified = classified.join(
            hits.selectExpr("key", "'block' AS listed").distinct(), "key", "left"
        )
        classified = classified.withColumn("verdict", coalesce("verdict", "listed"))
    return classified.select(
        col("key.id").alias("page_id"),
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
        "url",
    )


def canonicalize_url(url: str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, "www.", default port, trailing slash, fragment and tracking parameters,
    and sorts the remaining query parameters.
    """
    host = regexp_replace(
        _extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = rtrim(_extract_url_part(url, 2), lit("/"))
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _match_rules(urls: DataFrame, rules: DataFrame, bits_per_key: float) -> DataFrame:
    """Return all matching rules per URL. Paths are exploded into prefixes only for domains that may have a rule."""
    normalized = rules.select(
        _ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    valid_rules = materialize(
        normalized.filter("host != '' AND verdict IS NOT NULL").distinct()
    )
    max_labels, path_lengths = valid_rules.selectExpr(
        "max(size(split(host, '[.]')))", "collect_set(length(path))"
    ).first()

    suffixes = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, (max_labels or 1) + 1)
        )
    )
    domains = urls.select(
        "key", "path", explode(array_distinct(suffixes)).alias("host")
    )
    domains = BlockedBloomFilter.of(
        valid_rules, "host", bits_per_key=bits_per_key
    ).screen(domains, "host")
    prefixes = (
        domains.select("*", explode(lit(sorted(path_lengths) or [0])).alias("length"))
        .filter("length <= length(path)")
        .selectExpr("key", "host", "left(path, length) AS path")
    )
    matches = _join_lookup_table(prefixes, valid_rules, ["host", "path"], bits_per_key)
    return matches.selectExpr("key", "host", "concat(host, path) AS rule", "verdict")


def _join_lookup_table(
    probes: DataFrame, lookup: DataFrame, join_keys: Sequence[str], bits_per_key: float
) -> DataFrame:
    """Inner join ``probes`` to a materialized lookup table, salting hot keys if it is too large to broadcast."""
    candidates = BlockedBloomFilter.of(
        lookup, *join_keys, bits_per_key=bits_per_key
    ).screen(probes, *join_keys)
    if is_broadcastable(lookup):
        return candidates.join(lookup, list(join_keys))
    return spread_join(
        materialize(candidates), lookup.hint("shuffle_hash"), join_keys, by="key"
    )


def _extract_url_part(url: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _extract_host(url: str) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
