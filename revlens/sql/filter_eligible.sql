-- Records rated 1, 3 or 5 whose stripped text has 20 to 3000 characters.
WITH t AS (
  SELECT seq, record_id,
         regexp_replace(text, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS text,
         label + 1 AS rating
  FROM source_reviews)
SELECT seq, record_id, text, rating FROM t
WHERE rating IN (1, 3, 5) AND length(text) BETWEEN 20 AND 3000
