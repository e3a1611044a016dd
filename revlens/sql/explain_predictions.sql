-- Top five terms by absolute contribution (count x weight) for each text's predicted class.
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
  SELECT class, NULL, ln(n / (SELECT sum(n) FROM cls)) FROM cls),
st AS (SELECT seq, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM source_reviews),
sterms AS (
  SELECT seq, unnest(list_concat(t, CASE WHEN len(t) >= 2
           THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE []::VARCHAR[] END)) AS term
  FROM st),
hits AS (SELECT s.seq, m.class, sum(m.weight) AS s FROM sterms s JOIN model m ON s.term = m.term GROUP BY ALL),
z AS (SELECT st.seq, i.class, i.weight + coalesce(h.s, 0) AS z
      FROM st CROSS JOIN (SELECT class, weight FROM model WHERE term IS NULL) i
      LEFT JOIN hits h ON h.seq = st.seq AND h.class = i.class),
zm AS (SELECT seq, class, exp(z - max(z) OVER (PARTITION BY seq)) AS e FROM z),
p AS (SELECT seq, class, e / sum(e) OVER (PARTITION BY seq) AS p FROM zm),
pp AS (SELECT seq, class, p, row_number() OVER (PARTITION BY seq ORDER BY p DESC, class) AS r FROM p),
pred AS (SELECT seq, class FROM pp WHERE r = 1),
cnt AS (SELECT seq, term, count(*) AS n FROM sterms GROUP BY ALL),
contrib AS (
  SELECT cnt.seq, cnt.term, cnt.n * m.weight AS contribution
  FROM cnt JOIN pred ON pred.seq = cnt.seq JOIN model m ON m.term = cnt.term AND m.class = pred.class),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY abs(contribution) DESC, term) AS rank
           FROM contrib WHERE contribution <> 0)
SELECT seq, CAST(rank AS INTEGER) AS rank, term, contribution FROM ranked WHERE rank <= 5
