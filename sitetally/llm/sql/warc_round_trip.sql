-- The record of each page: the largest id of equal payloads of 1000 bytes is their response.
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(response = page_id, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM (
    SELECT
        page_id,
        ifnull(html, '') AS payload,
        if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM pages
)
