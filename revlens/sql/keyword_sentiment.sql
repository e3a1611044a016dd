-- Keyword fallback: substring hits of fixed keyword lists decide the label.
WITH t AS (
  SELECT seq, lower(coalesce(text, '')) AS low,
         ['excellent', 'great', 'love', 'perfect', 'fast', 'premium', 'durable', 'reliable'] AS pos,
         ['bad', 'poor', 'terrible', 'late', 'damaged', 'broken', 'cheap', 'disappointing'] AS neg
  FROM source_reviews),
h AS (
  SELECT seq, list_filter(pos, lambda k: contains(low, k)) AS ph, list_filter(neg, lambda k: contains(low, k)) AS nh FROM t),
p AS (
  SELECT seq, ph, nh, CASE WHEN len(ph) > len(nh) THEN 'positive' WHEN len(nh) > len(ph) THEN 'negative'
                           ELSE 'neutral' END AS predicted
  FROM h)
SELECT seq, predicted,
       CASE predicted WHEN 'positive' THEN 0.75 WHEN 'negative' THEN 0.75 ELSE 0.60 END AS confidence,
       CASE predicted WHEN 'positive' THEN 0.08 WHEN 'negative' THEN 0.75 ELSE 0.20 END AS p_negative,
       CASE predicted WHEN 'positive' THEN 0.17 WHEN 'negative' THEN 0.17 ELSE 0.60 END AS p_neutral,
       CASE predicted WHEN 'positive' THEN 0.75 WHEN 'negative' THEN 0.08 ELSE 0.20 END AS p_positive,
       CAST(len(ph) AS INTEGER) AS positive_hits, CAST(len(nh) AS INTEGER) AS negative_hits,
       list_transform(list_slice(list_concat(ph, nh), 1, 5), lambda x: {'token': x, 'weight': 0.25}) AS explanation
FROM p
