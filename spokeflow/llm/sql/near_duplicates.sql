WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingled AS one JOIN shingled AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared JOIN sizes AS of_a ON of_a.doc_id = a JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 100 * n_shared >= 85 * (of_a.n_shingles + of_b.n_shingles - n_shared)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, min(other_id) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
