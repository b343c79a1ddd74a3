-- Every document with the items of five words or more of which it has 80 % of the shingles.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[^[:space:][:punct:]]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(w) AS n, generate_subscripts(w, 1) AS place, unnest(w) AS word
    FROM worded
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER run AS shingle FROM words
    WINDOW run AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= n - 4
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), hits AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment, max({share: share, id: item_id}).id AS item_id
FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
