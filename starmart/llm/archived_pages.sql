WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> 35 - i % 8 * 5) % 32]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
