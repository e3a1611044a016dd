-- 5xx and non-2xx shares over 300 s windows sliding by 15 s, aligned to the epoch.
WITH d AS (SELECT DISTINCT * FROM api_requests),
w AS (
  SELECT (floor(epoch_us(started_at) / 15000000) * 15 - k * 15)::BIGINT AS ws, status_code
  FROM d, range(0, 20) AS t(k))
SELECT to_timestamp(ws)::TIMESTAMP AS window_start, count(*) AS requests,
       (count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / 300.0) / greatest(count(*) / 300.0, 0.001)
         AS ratio_5xx,
       (count(*) FILTER (WHERE status_code NOT BETWEEN 200 AND 299) / 300.0) / greatest(count(*) / 300.0, 0.001)
         AS ratio_non_2xx
FROM w GROUP BY ws
