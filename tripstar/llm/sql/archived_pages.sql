WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS keeper
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || substr(digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)]
        FOR place IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id < keeper THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id < keeper THEN keeper END AS refers_to,
    coalesce(nullif(trim(regexp_replace(url, '[[:cntrl:]]', '', 'g'), ' '), ''), 'about:blank') AS url
FROM payloads
