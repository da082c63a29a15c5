"""DuckDB reference queries that the tests use to verify the Spark ingest jobs."""

_SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}]"


def build_parse_ctes(lines_table: str) -> str:
    """Build the CTEs that parse a table of lines into ``records``, valid records (``sound``) and their details."""
    return rf"""
    stripped AS (
        SELECT file_name, line_id, regexp_replace(line, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS text FROM {lines_table}),
    tagged AS MATERIALIZED (
        SELECT *, regexp_split_to_array(text, '{_SPACE}+') AS words,
            regexp_replace(text, '^[^:]*:{_SPACE}*', '') AS rest,
            regexp_extract(text, '^(Id:|ASIN:|title:|group:|salesrank:|similar:|\|)') AS label,
            regexp_matches(text, '^[0-9]{{4}}-[0-9][0-9]?-[0-9]') AS is_review,
            count(*) FILTER (text LIKE 'Id:%') OVER (PARTITION BY file_name ORDER BY line_id) AS record_no
        FROM stripped WHERE text <> '' QUALIFY record_no > 0),
    all_reviews AS (
        SELECT file_name, record_no, line_id, words[3] AS customer_id,
            row_number() OVER (PARTITION BY file_name, record_no ORDER BY line_id) AS review_no,
            CASE WHEN words[1] NOT LIKE '0000%' THEN try_strptime(words[1], '%Y-%m-%d')::DATE END AS review_date,
            try_cast(regexp_extract(words[5], '^[+-]?[0-9]+$') AS INT) AS rating,
            try_cast(regexp_extract(words[7], '^[+-]?[0-9]+$') AS INT) AS votes,
            try_cast(regexp_extract(words[9], '^[+-]?[0-9]+$') AS INT) AS helpful
        FROM tagged WHERE is_review),
    all_paths AS (
        SELECT file_name, record_no,
            row_number() OVER (PARTITION BY file_name, record_no ORDER BY line_id)::INT AS path_no,
            [piece FOR piece IN regexp_split_to_array(text, '\|{_SPACE}*')
                IF regexp_matches(piece, '^.+\[[0-9]+\]')] AS pieces
        FROM tagged WHERE label = '|'),
    all_segments AS (
        SELECT file_name, record_no, path_no, depth::INT AS depth, depth = n_pieces AS is_leaf,
            try_cast(regexp_extract(piece, '^.+\[([0-9]+)\]', 1) AS INT)::BIGINT AS category_id,
            regexp_replace(regexp_extract(piece, '^(.+)\[[0-9]+\]', 1), '{_SPACE}+$', '') AS name
        FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS depth, len(pieces) AS n_pieces
              FROM all_paths)),
    headers AS MATERIALIZED (
        SELECT file_name, record_no, count(*)::INT AS n_lines,
            last(words[2] ORDER BY line_id) FILTER (label = 'Id:') AS source_id,
            last(words[2] ORDER BY line_id) FILTER (label = 'ASIN:') AS asin,
            last(rest ORDER BY line_id) FILTER (label = 'title:') AS title,
            last(rest ORDER BY line_id) FILTER (label = 'group:') AS group_name,
            last(regexp_extract(rest, '^[0-9]+$') ORDER BY line_id) FILTER (label = 'salesrank:') AS rank_digits,
            last(words ORDER BY line_id) FILTER (label = 'similar:') AS similar_words,
            last(words ORDER BY line_id) FILTER (text LIKE 'categories:%') AS path_count_words,
            last(words ORDER BY line_id) FILTER (text LIKE 'reviews:%') AS review_count_words,
            (count(*) FILTER (label = '|'))::INT AS n_category_paths,
            (count(*) FILTER (is_review))::INT AS n_reviews,
            bool_or(label = '' AND NOT is_review AND contains(text, 'discontinued product')) AS discontinued
        FROM tagged GROUP BY ALL),
    faults AS (
        SELECT file_name, record_no, 'missing_field' AS fault FROM headers
        WHERE source_id || asin || title || group_name IS NULL
        UNION SELECT file_name, record_no, 'too_long' FROM headers WHERE len(asin) > 20 OR len(group_name) > 50
        UNION SELECT file_name, record_no, 'too_long' FROM all_reviews WHERE len(customer_id) > 20
        UNION SELECT file_name, record_no, 'bad_rank' FROM headers
        WHERE rank_digits <> '' AND try_cast(rank_digits AS INT) IS NULL
        UNION SELECT file_name, record_no, 'bad_path' FROM all_paths WHERE len(pieces) = 0
        UNION SELECT file_name, record_no, 'bad_path' FROM all_segments WHERE category_id IS NULL
        UNION SELECT file_name, record_no, 'bad_review' FROM all_reviews
        WHERE review_date IS NULL OR rating IS NULL OR votes IS NULL OR helpful IS NULL
        UNION SELECT file_name, record_no, 'self_similar' FROM headers WHERE list_contains(similar_words[3:], asin)),
    records AS MATERIALIZED (
        SELECT *, try_cast(rank_digits AS INT) AS sales_rank, coalesce(similar_words[3:], []) AS similar_asins,
            NOT discontinued AND n_faults IS NOT NULL AS faulty
        FROM headers
        LEFT JOIN (SELECT file_name, record_no, count(*) AS n_faults FROM faults GROUP BY ALL)
            USING (file_name, record_no)),
    sound AS MATERIALIZED (
        SELECT *, coalesce(n_low, 0)::INT AS n_low_reviews,
            row_number() OVER (ORDER BY file_name, record_no) AS product_id,
            row_number() OVER (PARTITION BY asin ORDER BY file_name, record_no) = 1 AS is_first
        FROM records
        LEFT JOIN (SELECT file_name, record_no, count(*) FILTER (rating <= 2) AS n_low, avg(rating) AS avg_rating
                   FROM all_reviews GROUP BY ALL) USING (file_name, record_no)
        WHERE NOT discontinued AND NOT faulty),
    sound_keys AS (SELECT file_name, record_no, asin FROM sound),
    reviews AS (
        SELECT row_number() OVER (ORDER BY file_name, line_id) AS review_id, *
        FROM all_reviews JOIN sound_keys USING (file_name, record_no)),
    segments AS (
        SELECT *,
            lag(category_id) OVER (PARTITION BY file_name, record_no ORDER BY path_no, depth) AS parent_id,
            lag(category_id) OVER (PARTITION BY file_name, record_no, path_no ORDER BY depth) AS path_parent_id,
            row_number() OVER (PARTITION BY category_id ORDER BY file_name, record_no, path_no, depth) = 1 AS is_first
        FROM all_segments JOIN sound_keys USING (file_name, record_no)),
    mentions AS (
        SELECT file_name, record_no, asin, generate_subscripts(similar_asins, 1)::INT AS mention_no,
            unnest(similar_asins) AS similar_asin
        FROM sound),
    loaded_product AS (
        SELECT product_id, asin, title, group_name, sales_rank, n_category_paths, n_reviews, n_low_reviews, avg_rating
        FROM sound WHERE is_first),
    loaded_review AS (SELECT review_id, asin, customer_id, review_date, rating, votes, helpful FROM reviews),
    loaded_category AS (SELECT category_id, name, parent_id FROM segments WHERE is_first),
    loaded_product_category AS (SELECT DISTINCT asin, category_id FROM segments WHERE is_leaf),
    loaded_product_similar AS (
        SELECT DISTINCT asin, similar_asin FROM mentions WHERE similar_asin IN (SELECT asin FROM sound))
    """


_DUMP_CTES = f"WITH {build_parse_ctes('dump_line')}"

DROP_DISCONTINUED = f"{_DUMP_CTES} SELECT file_name, record_no, source_id, asin, n_lines FROM records WHERE NOT discontinued"

EXTRACT_PRODUCTS = f"{_DUMP_CTES} SELECT file_name, record_no, source_id, asin, title, group_name, sales_rank FROM sound"

PRODUCT_STATS = f"""{_DUMP_CTES}
SELECT file_name, record_no, asin, n_category_paths, n_reviews, n_low_reviews, avg_rating FROM sound
"""

EXTRACT_SIMILAR = f"{_DUMP_CTES} SELECT * FROM mentions"

EXTRACT_REVIEWS = f"""{_DUMP_CTES}
SELECT file_name, record_no, review_no, asin, customer_id, review_date, rating, votes, helpful FROM reviews
"""

EXTRACT_CATEGORY_PATHS = f"{_DUMP_CTES} SELECT file_name, record_no, asin, path_no, depth, category_id, name FROM segments"

CATEGORY_EDGES = f"""{_DUMP_CTES}
SELECT file_name, record_no, asin, path_no, depth, category_id, name, parent_id FROM segments
"""

LEAF_CATEGORIES = f"{_DUMP_CTES} SELECT file_name, record_no, asin, path_no, category_id FROM segments WHERE is_leaf"

PARSE_NESTED_PRODUCTS = f"""{_DUMP_CTES},
paths AS (
    SELECT file_name, record_no, path_no, list(struct_pack(category_id, name) ORDER BY depth) AS path
    FROM segments GROUP BY ALL),
path_lists AS (SELECT file_name, record_no, list(path ORDER BY path_no) AS items FROM paths GROUP BY ALL),
review_lists AS (
    SELECT file_name, record_no,
        list(struct_pack(review_date, customer_id, rating, votes, helpful) ORDER BY line_id) AS items
    FROM reviews GROUP BY ALL)
SELECT file_name, record_no, asin, title, group_name, sales_rank, similar_asins,
    coalesce(path_lists.items, []) AS category_paths, coalesce(review_lists.items, []) AS reviews
FROM sound LEFT JOIN path_lists USING (file_name, record_no) LEFT JOIN review_lists USING (file_name, record_no)
"""

LOAD_PRODUCTS = f"{_DUMP_CTES} SELECT * FROM loaded_product"

LOAD_REVIEWS = f"{_DUMP_CTES} SELECT * FROM loaded_review"

LOAD_CATEGORIES = f"{_DUMP_CTES} SELECT * FROM loaded_category"

LOAD_CATEGORIES_BY_PATH = f"{_DUMP_CTES} SELECT category_id, name, path_parent_id AS parent_id FROM segments WHERE is_first"

LOAD_PRODUCT_CATEGORIES = f"{_DUMP_CTES} SELECT * FROM loaded_product_category"

LOAD_SIMILAR_PRODUCTS = f"{_DUMP_CTES} SELECT * FROM loaded_product_similar"

VALIDATE_DELIVERIES = f"""WITH {build_parse_ctes('delivery_line')}
SELECT file_name, record_no, asin, fault FROM faults JOIN records USING (file_name, record_no) WHERE faulty
"""

CATEGORY_CONFLICTS = f"""{_DUMP_CTES}
SELECT * FROM (
    SELECT category_id, count(*) AS n_sightings, count(DISTINCT name) AS n_names,
        count(DISTINCT coalesce(path_parent_id, -1)) AS n_parents,
        max(path_parent_id) FILTER (is_first) AS path_parent_id, max(parent_id) FILTER (is_first) AS loaded_parent_id
    FROM segments GROUP BY ALL)
WHERE n_names > 1 OR n_parents > 1 OR path_parent_id IS DISTINCT FROM loaded_parent_id
"""

UNRESOLVED_SIMILAR = f"""{_DUMP_CTES}
SELECT similar_asin,
    CASE WHEN similar_asin IN (SELECT asin FROM records WHERE discontinued) THEN 'discontinued'
         WHEN similar_asin IN (SELECT asin FROM records WHERE faulty) THEN 'faulty' ELSE 'unknown' END AS reason,
    count(*) AS n_mentions, count(DISTINCT asin) AS n_sources
FROM mentions WHERE similar_asin NOT IN (SELECT asin FROM sound) GROUP BY similar_asin
"""

DECLARED_COUNT_MISMATCHES = f"""{_DUMP_CTES},
counts AS (
    SELECT file_name, record_no, asin, 'similar' AS field, similar_words[2] AS declared, len(similar_asins) AS n_found
    FROM sound
    UNION ALL SELECT file_name, record_no, asin, 'categories', path_count_words[2], n_category_paths FROM sound
    UNION ALL SELECT file_name, record_no, asin, 'reviews',
        review_count_words[list_position(review_count_words, 'downloaded:') + 1], n_reviews FROM sound)
SELECT file_name, record_no, asin, field, try_cast(declared AS BIGINT) AS n_declared, n_found
FROM counts WHERE regexp_full_match(declared, '[0-9]{{1,18}}') AND n_declared <> n_found
"""

DIFF_DUMP_AGAINST_CATALOG = f"""{_DUMP_CTES}
SELECT asin,
    CASE WHEN o.asin IS NULL THEN 'added' WHEN n.asin IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.title AS old_title, n.title AS new_title, o.group_name AS old_group_name, n.group_name AS new_group_name,
    o.sales_rank AS old_sales_rank, n.sales_rank AS new_sales_rank
FROM product o FULL JOIN loaded_product n USING (asin)
WHERE o.title IS DISTINCT FROM n.title OR o.group_name IS DISTINCT FROM n.group_name
    OR o.sales_rank IS DISTINCT FROM n.sales_rank
"""
