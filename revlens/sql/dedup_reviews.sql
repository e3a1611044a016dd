-- First row per cleaned, lowercased text.
WITH k AS (
  SELECT row_no, lower(regexp_replace(regexp_replace(coalesce(review_text, ''),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS key
  FROM review_rows)
SELECT min(row_no) AS row_no, key, count(*) AS dup_rows FROM k GROUP BY key
