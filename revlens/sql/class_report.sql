-- Per-class precision, recall, F1 and support of the rating-derived label, with averages.
WITH p AS (
  SELECT sentiment AS actual,
         CASE WHEN rating IS NULL THEN NULL WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral'
              ELSE 'positive' END AS predicted
  FROM review_rows WHERE sentiment IN ('negative', 'neutral', 'positive')),
l(label) AS (VALUES ('negative'), ('neutral'), ('positive')),
c AS (
  SELECT label,
         (SELECT count(*) FROM p WHERE actual = label AND predicted = label) AS tp,
         (SELECT count(*) FROM p WHERE predicted = label) AS pn,
         (SELECT count(*) FROM p WHERE actual = label) AS support
  FROM l),
m AS (
  SELECT label, CASE WHEN pn > 0 THEN tp / pn ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall, support
  FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
      FROM m)
SELECT label, precision, recall, f1, support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f
