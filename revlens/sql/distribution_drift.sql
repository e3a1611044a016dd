-- Total variation distance between label distributions before and after 2026-10-01.
WITH b AS (SELECT sentiment AS label, count(*) AS n FROM review_rows
           WHERE ingested_at < TIMESTAMPTZ '2026-10-01 00:00:00+00' GROUP BY ALL),
c AS (SELECT sentiment AS label, count(*) AS n FROM review_rows
      WHERE ingested_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00' GROUP BY ALL),
tb AS (SELECT coalesce(sum(n), 0) AS t FROM b), tc AS (SELECT coalesce(sum(n), 0) AS t FROM c)
SELECT (SELECT t FROM tb)::BIGINT AS baseline_rows, (SELECT t FROM tc)::BIGINT AS current_rows,
       coalesce(sum(abs(coalesce(b.n, 0) / greatest((SELECT t FROM tb), 1)
                        - coalesce(c.n, 0) / greatest((SELECT t FROM tc), 1))), 0) / 2 AS drift
FROM b FULL OUTER JOIN c ON b.label IS NOT DISTINCT FROM c.label
