-- Length statistics of review text as stored (NULL as empty).
WITH l AS (SELECT length(coalesce(review_text, '')) AS len FROM review_rows)
SELECT count(*) AS n, min(len)::BIGINT AS min, max(len)::BIGINT AS max, avg(len) AS mean,
       var_samp(len) AS variance, quantile_cont(len, 0.5) AS median, quantile_cont(len, 0.95) AS p95,
       quantile_cont(len, 0.99) AS p99
FROM l
