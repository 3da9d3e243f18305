"""Brute-force DuckDB reference queries for the corpus jobs that have an exact expected result."""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERCASE_TEXT = _LOWERCASE_TEMPLATE.format("coalesce(text, '')")

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following
    FROM worded),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle FROM placed
    WHERE following IS NOT NULL OR n = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL),
common AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b
    ON b.doc_id = other WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, origin) AS (SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n
    FROM benchmark),
windows AS (SELECT item_id, n,
    unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0),
runs AS (SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
    unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (SELECT page_id, {_LOWERCASE_TEMPLATE.format(_URL_PART.format(1))} AS host,
    {_URL_PART.format(2)} AS path FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
