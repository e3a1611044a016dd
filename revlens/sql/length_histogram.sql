-- 40 equal-width bins of text length from min to max; the last bin is closed.
WITH l AS (SELECT length(coalesce(review_text, '')) AS len FROM review_rows),
b AS (SELECT min(len) AS lo, max(len) AS hi FROM l),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi,
             CASE WHEN lo = hi THEN lo ELSE lo + (i - 1) * (hi - lo) / 40.0 END AS lower,
             CASE WHEN lo = hi THEN lo ELSE lo + i * (hi - lo) / 40.0 END AS upper
      FROM b, range(1, 41) AS t(i))
SELECT bin, lower::DOUBLE AS lower, upper::DOUBLE AS upper,
       (SELECT count(*) FROM l
        WHERE CASE WHEN g.lo = g.hi THEN g.bin = 1
                   ELSE len >= g.lower AND (len < g.upper OR (g.bin = 40 AND len <= g.hi)) END) AS count
FROM g
