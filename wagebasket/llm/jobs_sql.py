"""Brute-force DuckDB reference queries that the tests use to cross-check the corpus jobs."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# Ids may be null or duplicated, so use a row number as a surrogate key.
_NUMBERED_CTE = (
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM documents)"
)

SHARED_LINE_REMOVAL = rf"""
WITH {_NUMBERED_CTE},
split AS (SELECT n, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM numbered),
lines AS (
    SELECT n, doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
judged AS (
    SELECT *,
           length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY n, doc_id
"""

EXACT_COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH {_NUMBERED_CTE},
split AS (
    SELECT n, doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_WORD_PATTERN}) AS words FROM numbered
),
words AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT n, unnest(range(1, len(words) - 33)) AS place,
           unnest([md5(array_to_string(words[i:i + 34], ' ')) FOR i IN range(1, len(words) - 33)])
               AS content
    FROM split
),
repeated AS (SELECT n, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
covered AS (SELECT DISTINCT n, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (n, place) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (n)
"""

BENCHMARK_CONTAMINATION = f"""
WITH {_NUMBERED_CTE},
split AS (SELECT n, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM numbered),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS content
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT n, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM split, (SELECT DISTINCT width FROM windows)
),
covered AS (
    SELECT n, item, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (width, content)
),
hits AS (
    SELECT n, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM covered GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (n)
"""

# Covers only the base phrase columns of `license_summary`.
BASE_LICENSE_PHRASES = f"""
WITH {_NUMBERED_CTE},
split AS (SELECT n, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM numbered),
phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
),
places AS (
    SELECT n, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM split, phrases
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (n) GROUP BY n, doc_id
"""

NEAR_COPY_COMPONENTS = f"""
WITH RECURSIVE {_NUMBERED_CTE},
split AS (SELECT n, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WHITESPACE_WORD_PATTERN}) AS words FROM numbered),
sets AS MATERIALIZED (
    SELECT n, doc_id,
           list_distinct([array_to_string(words[i:i + 2], ' ')
                          FOR i IN range(1, greatest(len(words) - 2, 1) + 1) IF len(words) > 0])
               AS shingles
    FROM split
),
members AS (SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.n AS one, b.n AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(n, other) AS (
    SELECT n, n FROM sets
    UNION SELECT reached.n, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT own.doc_id, any_value(len(own.shingles)) AS n_shingles, min(far.doc_id) AS component_id,
       count(*) AS component_size
FROM reached JOIN sets own USING (n) JOIN sets far ON far.n = reached.other
GROUP BY own.n, own.doc_id
"""
