-- One-row quality profile; lengths are of the text stripped of Unicode whitespace.
WITH t AS (
  SELECT *, length(coalesce(regexp_replace(review_text,
      '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')) AS len
  FROM review_rows)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE review_id IS NULL) AS nulls_review_id,
       count(*) FILTER (WHERE review_text IS NULL) AS nulls_review_text,
       count(*) FILTER (WHERE rating IS NULL) AS nulls_rating,
       count(*) FILTER (WHERE sentiment IS NULL) AS nulls_sentiment,
       count(*) FILTER (WHERE source IS NULL) AS nulls_source,
       count(*) FILTER (WHERE ingested_at IS NULL) AS nulls_ingested_at,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS invalid_ratings,
       count(*) FILTER (WHERE len = 0) AS empty_texts,
       count(*) FILTER (WHERE len < 20) AS short_texts,
       count(*) FILTER (WHERE len > 3000) AS long_texts
FROM t
