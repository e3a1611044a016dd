-- Top 20 terms per class by signed naive Bayes weight.
WITH tr AS (
  SELECT row_no, sentiment, review_text FROM review_rows WHERE sentiment IN ('negative', 'neutral', 'positive')),
tok AS (SELECT row_no, sentiment, regexp_extract_all(lower(coalesce(review_text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM tr),
terms AS (
  SELECT row_no, sentiment, unnest(list_concat(t, CASE WHEN len(t) >= 2
           THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE []::VARCHAR[] END)) AS term
  FROM tok),
c AS (SELECT row_no, sentiment, term, count(*) AS count FROM terms GROUP BY ALL),
v AS (SELECT term FROM c GROUP BY term HAVING count(*) >= 2 ORDER BY sum(count) DESC, term LIMIT 50000),
cls AS (SELECT sentiment AS class, count(*) AS n FROM tr GROUP BY 1),
ct AS (SELECT sentiment AS class, term, sum(count) AS n FROM c WHERE term IN (SELECT term FROM v) GROUP BY ALL),
grid AS (SELECT cls.class, v.term, coalesce(ct.n, 0) AS n FROM cls CROSS JOIN v
         LEFT JOIN ct ON ct.class = cls.class AND ct.term = v.term),
tot AS (SELECT class, sum(n) AS total FROM grid GROUP BY class),
model AS (
  SELECT grid.class, grid.term, ln((grid.n + 0.5) / (tot.total + 0.5 * (SELECT count(*) FROM v))) AS weight
  FROM grid JOIN tot USING (class)
  UNION ALL
  SELECT class, NULL, ln(n / (SELECT sum(n) FROM cls)) FROM cls)
SELECT class, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT class, term, weight, row_number() OVER (PARTITION BY class ORDER BY weight DESC, term) AS rank
  FROM model WHERE term IS NOT NULL) WHERE rank <= 20
