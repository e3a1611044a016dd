-- Request totals per endpoint, method and status over distinct requests.
WITH d AS (SELECT DISTINCT * FROM api_requests)
SELECT endpoint, method, status_code, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS errors,
       count(*) FILTER (WHERE predicted_sentiment = 'negative') AS predicted_negative,
       count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS predicted_neutral,
       count(*) FILTER (WHERE predicted_sentiment = 'positive') AS predicted_positive,
       avg(text_length) AS mean_text_length
FROM d GROUP BY ALL
