-- First failing cleaning rule per row; duplicates among rows that pass the length rules.
WITH c AS (
  SELECT row_no, regexp_replace(regexp_replace(coalesce(review_text, ''),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS review_text
  FROM review_rows),
r AS (
  SELECT *, CASE WHEN length(review_text) = 0 THEN 'empty_review_text'
                 WHEN length(review_text) < 20 THEN 'below_min_text_length'
                 WHEN length(review_text) > 3000 THEN 'above_max_text_length' END AS reason
  FROM c),
f AS (SELECT lower(review_text) AS key, min(row_no) AS first_row FROM r WHERE reason IS NULL GROUP BY 1)
SELECT r.row_no, r.review_text,
       coalesce(r.reason, CASE WHEN r.row_no > f.first_row THEN 'duplicate_review_text' END) AS rejection_reason
FROM r LEFT JOIN f ON r.reason IS NULL AND lower(r.review_text) = f.key
