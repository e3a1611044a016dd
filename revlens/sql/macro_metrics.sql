-- Accuracy and macro precision / recall / F1 over labels seen in truth or prediction.
WITH p AS (
  SELECT sentiment AS actual,
         CASE WHEN rating IS NULL THEN NULL WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral'
              ELSE 'positive' END AS predicted
  FROM review_rows WHERE sentiment IS NOT NULL),
l AS (SELECT actual AS label FROM p UNION SELECT predicted FROM p WHERE predicted IS NOT NULL),
c AS (
  SELECT label,
         (SELECT count(*) FROM p WHERE actual = label AND predicted = label) AS tp,
         (SELECT count(*) FROM p WHERE predicted = label) AS pn,
         (SELECT count(*) FROM p WHERE actual = label) AS support
  FROM l),
m AS (
  SELECT CASE WHEN pn > 0 THEN tp / pn ELSE 0 END AS pr, CASE WHEN support > 0 THEN tp / support ELSE 0 END AS re
  FROM c),
f AS (SELECT pr, re, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM m)
SELECT (SELECT count(*) FROM p) AS rows,
       (SELECT count(*) FILTER (WHERE actual = predicted) / count(*) FROM p) AS accuracy,
       avg(pr) AS macro_precision, avg(re) AS macro_recall, avg(f1) AS macro_f1
FROM f
