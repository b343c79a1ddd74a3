-- Every document's links at a Jaccard similarity of 0.8 on five-word shingles, and where they lead.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), words AS (
    SELECT doc_id, len(w) AS n, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER run AS shingle FROM words
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT r.doc_id, other FROM reached r JOIN links ON links.doc_id = r.member
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
       (SELECT min(member) FROM reached WHERE doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
FROM documents d
