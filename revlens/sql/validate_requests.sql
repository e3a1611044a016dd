-- Scoring requests routed to valid rows or a reason.
SELECT seq, reason IS NULL AS valid, reason
FROM (SELECT seq, CASE WHEN text IS NULL THEN 'missing_review_text' WHEN length(text) = 0 THEN 'empty_review_text'
                      WHEN length(text) > 5000 THEN 'review_text_too_long' END AS reason
      FROM source_reviews)
