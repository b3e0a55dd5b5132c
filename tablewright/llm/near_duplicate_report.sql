-- The Jaccard similarity of all documents that share a shingle, and the smallest id that links lead to.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split)
    QUALIFY place <= greatest(n - 4, 1)
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM (SELECT DISTINCT * FROM runs)
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, coalesce(n, 0) AS n_shingles, doc_id AS other FROM documents LEFT JOIN members USING (doc_id)
    UNION
    SELECT doc_id, n_shingles, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, component_id = doc_id AS kept
FROM reached GROUP BY doc_id, n_shingles
