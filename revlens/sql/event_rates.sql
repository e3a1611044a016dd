-- Requests per second over windows sliding by 15 s: 60 s overall, by status, endpoint and predicted label,
-- 300 s by reason of invalid input.
WITH d AS (SELECT DISTINCT * FROM api_requests),
dims AS (
  SELECT started_at, 'all' AS dimension, '' AS value, 60 AS seconds FROM d
  UNION ALL SELECT started_at, 'status', CAST(status_code AS VARCHAR), 60 FROM d
  UNION ALL SELECT started_at, 'endpoint', endpoint, 60 FROM d
  UNION ALL SELECT started_at, 'predicted', predicted_sentiment, 60 FROM d WHERE predicted_sentiment IS NOT NULL
  UNION ALL SELECT started_at, 'invalid_reason', invalid_reason, 300 FROM d WHERE status_code = 422 AND invalid_reason IS NOT NULL),
w AS (
  SELECT (floor(epoch_us(started_at) / 15000000) * 15 - k * 15)::BIGINT AS ws, dimension, value, seconds
  FROM dims, range(0, 20) AS t(k) WHERE k < seconds / 15)
SELECT to_timestamp(ws)::TIMESTAMP AS window_start, dimension, value, count(*) / any_value(seconds)::DOUBLE AS rate
FROM w GROUP BY ws, dimension, value
