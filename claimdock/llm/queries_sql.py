"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                            lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place))
    WHERE place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT source, target
    FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL)
    JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE source = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       keep_id = doc_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""
