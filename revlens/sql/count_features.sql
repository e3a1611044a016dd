-- Per-row counts of vocabulary terms: 1-2-grams, df >= 2, top 50000 by occurrences (ties by term).
WITH tok AS (
  SELECT row_no, regexp_extract_all(lower(coalesce(review_text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM review_rows),
terms AS (
  SELECT row_no, unnest(list_concat(t, CASE WHEN len(t) >= 2
           THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE []::VARCHAR[] END)) AS term
  FROM tok),
c AS (SELECT row_no, term, count(*) AS count FROM terms GROUP BY ALL),
v AS (SELECT term FROM c GROUP BY term HAVING count(*) >= 2 ORDER BY sum(count) DESC, term LIMIT 50000)
SELECT row_no, term, count FROM c WHERE term IN (SELECT term FROM v)
