-- First 5000 eligible records per class by source order.
WITH e AS (
  SELECT seq, label + 1 AS rating FROM source_reviews
  WHERE label + 1 IN (1, 3, 5)
    AND length(regexp_replace(text, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'))
        BETWEEN 20 AND 3000),
r AS (
  SELECT seq, CASE rating WHEN 1 THEN 'negative' WHEN 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
         row_number() OVER (PARTITION BY rating ORDER BY seq) AS rank
  FROM e)
SELECT seq, sentiment, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5000
