-- Counts and shares per sentiment value and rating value, with the imbalance ratio.
WITH v AS (
  SELECT 'sentiment' AS dimension, sentiment AS value FROM review_rows
  UNION ALL
  SELECT 'rating', CAST(rating AS VARCHAR) FROM review_rows),
c AS (SELECT dimension, value, count(*) AS count FROM v GROUP BY ALL),
imb AS (
  SELECT coalesce(max(count)::DOUBLE / min(count), 0.0) AS imbalance
  FROM c WHERE dimension = 'sentiment' AND value IN ('negative', 'neutral', 'positive'))
SELECT dimension, value, count, count / sum(count) OVER (PARTITION BY dimension) AS share, imbalance
FROM c, imb
