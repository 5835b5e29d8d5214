"""DuckDB reference implementations of some corpus queries, using plain joins and aggregations."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

# The final verdicts depend on quantile sketches, so they are omitted from this query.
QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       coalesce(len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')), 0) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

EXACT_COPIES = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), kept AS (
    SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), smoothed AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n,
           sum(count(doc_id)) OVER (PARTITION BY lang, term) AS lang_n
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000 * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM smoothed WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
           coalesce(sum((mine.p - theirs.p) * (mine.p - theirs.p) // theirs.p), 0) AS value
    FROM sources own JOIN sources other ON own.lang = other.lang AND own.source <> other.source
    LEFT JOIN shares mine ON mine.lang = own.lang AND mine.source = own.source
    LEFT JOIN shares theirs
        ON theirs.lang = own.lang AND theirs.source = other.source AND theirs.term = mine.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
