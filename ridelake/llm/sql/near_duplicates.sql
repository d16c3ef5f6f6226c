WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle_sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 5], ' '))) AS own
    FROM worded WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM shingle_sets
), similar_pairs AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN similar_pairs ON other = src
)
SELECT doc_id, coalesce(len(own), 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) LEFT JOIN shingle_sets USING (doc_id)
