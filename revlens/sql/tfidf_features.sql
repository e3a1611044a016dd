-- TF-IDF weights on the count vocabulary, idf = ln((1 + N) / (1 + df)) + 1, L2-normalized per row.
WITH tok AS (
  SELECT row_no, regexp_extract_all(lower(coalesce(review_text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM review_rows),
terms AS (
  SELECT row_no, unnest(list_concat(t, CASE WHEN len(t) >= 2
           THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE []::VARCHAR[] END)) AS term
  FROM tok),
c AS (SELECT row_no, term, count(*) AS count FROM terms GROUP BY ALL),
v AS (SELECT term, count(*) AS df FROM c GROUP BY term HAVING count(*) >= 2 ORDER BY sum(count) DESC, term LIMIT 50000),
n AS (SELECT count(*) AS n FROM review_rows),
w AS (SELECT c.row_no, c.term, c.count * (ln((1 + (SELECT n FROM n)) / (1 + v.df)) + 1) AS raw
      FROM c JOIN v USING (term))
SELECT row_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_no)) AS weight FROM w
