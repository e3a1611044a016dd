-- Surplus rows by id and by lowercased text; NULL counts as one value.
SELECT count(*) AS rows,
       count(*) - count(DISTINCT coalesce(review_id, chr(0) || 'null')) AS duplicate_ids,
       count(*) - count(DISTINCT coalesce(lower(review_text), chr(0) || 'null')) AS duplicate_texts
FROM review_rows
