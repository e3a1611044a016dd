-- Stripped, lowercased texts carrying two or more distinct labels.
SELECT lower(coalesce(regexp_replace(review_text,
         '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')) AS text_key,
       count(*) AS rows, count(DISTINCT sentiment) AS labels
FROM review_rows
GROUP BY 1
HAVING count(DISTINCT sentiment) >= 2
