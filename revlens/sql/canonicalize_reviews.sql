-- Source records as reviews, stamped with the fixed report time.
SELECT seq, CAST(record_id AS VARCHAR) AS review_id,
       coalesce(regexp_replace(text, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')
         AS review_text,
       label + 1 AS rating,
       CASE WHEN label + 1 <= 2 THEN 'negative' WHEN label + 1 = 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
       'public_reviews' AS source,
       TIMESTAMP '2026-11-01 00:00:00' AS ingested_at
FROM source_reviews
WHERE label IS NOT NULL
