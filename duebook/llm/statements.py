"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

EXACT_COPY_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM split),
running AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS is_whole
    FROM running
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM marked
    WHERE goes IS NOT TRUE
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM numbered LEFT JOIN kept USING (row_no)
"""

ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT
        page_id,
        url,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS original
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN nullif(original, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to,
    replace(replace(url, chr(13), '%0D'), chr(10), '%0A') AS url
FROM captures
"""
