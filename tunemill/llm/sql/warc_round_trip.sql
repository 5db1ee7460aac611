WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 100 AND original < page_id AS repeats
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN repeats THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN repeats THEN original END AS refers_to
FROM payloads
