"""DuckDB SQL equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = keep_id AS kept, text_sha256
    FROM (SELECT doc_id,
                 sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g'))
                 AS text_sha256
          FROM documents)
    WINDOW same AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    numbered AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
        FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM numbered
        WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY i <= greatest(n - 4, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id),
    held AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, size AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
    JOIN sizes USING (doc_id)
"""
