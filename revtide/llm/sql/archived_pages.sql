WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original_id
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(original_id = page_id, 'response', 'revisit') AS record_type,
    nullif(original_id, page_id) AS refers_to
FROM originals
