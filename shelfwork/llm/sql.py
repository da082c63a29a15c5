"""Brute-force DuckDB versions of the corpus queries that SQL can express, used as references in the tests."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWER.format("coalesce(text, '')")

_COMPONENTS = """
    reached(id, other) AS (
        SELECT id, id FROM members UNION SELECT id, b FROM reached JOIN links ON other = a
    ),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

BENCHMARK_OVERLAP = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
    windows AS (
        SELECT item_id, n,
            unnest([array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS passage
        FROM (SELECT *, least(len(words), 13) AS n FROM items WHERE len(words) > 0)
    ),
    places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
    onwards AS (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
        FROM places
    ),
    passages AS (
        SELECT doc_id, place, n, array_to_string(words[:n], ' ') AS passage
        FROM onwards, (SELECT DISTINCT n FROM windows)
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit FROM passages JOIN windows USING (n, passage)
    ),
    found AS (
        SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
            array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
        FROM hits GROUP BY doc_id
    )
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_VERDICTS = rf"""
WITH rules(verdict, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
            ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    urls AS (
        SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
            string_split(regexp_extract(url, '://[^?#]*\?([^#]*)', 1), '&') AS parameters
        FROM pages
    ),
    ruled AS (
        SELECT page_id, host, path, domain || prefix AS rule, verdict AS ruling, (
            regexp_replace(host, '^([^@]*@)?(www\.)?|\.?(:80|:443)?$', '', 'g'),
            rtrim(path, '/'),
            list_sort([one FOR one IN parameters IF NOT regexp_matches(one, '^$|^(utm_[a-z]+|gclid|fbclid)(=|$)')])
        ) AS canonical
        FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
    )
SELECT page_id, host, path, rule, coalesce(ruling, max(ruling) OVER (PARTITION BY canonical), 'allow') AS verdict
FROM ruled
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    members AS (
        SELECT id, list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM texts
    ),
    held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM members),
    links AS (
        SELECT x.id AS a, y.id AS b FROM held x JOIN held y USING (shingle)
        GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
    ), {_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM members JOIN components USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM members
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
    ),
    links AS (
        SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
        WHERE x.id != y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
    ), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""
