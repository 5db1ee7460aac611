WITH docs AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {{folded_documents}}
), items AS (
    SELECT item_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, words[start : start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), places AS (
    SELECT doc_id, start, size, words[start : start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words))
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
                 unnest(range(start, start + size)) AS place
          FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
