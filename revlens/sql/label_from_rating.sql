-- Label derived from the star rating.
SELECT row_no, rating,
       CASE WHEN rating IS NULL THEN NULL WHEN rating <= 2 THEN 'negative'
            WHEN rating = 3 THEN 'neutral' ELSE 'positive' END AS derived_sentiment
FROM review_rows
