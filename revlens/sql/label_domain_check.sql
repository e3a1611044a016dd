-- Labels outside the allowed set, and allowed labels never observed.
WITH allowed(label) AS (VALUES ('negative'), ('neutral'), ('positive')),
seen AS (SELECT DISTINCT sentiment AS label FROM review_rows WHERE sentiment IS NOT NULL)
SELECT 'invalid' AS kind, label FROM seen WHERE label NOT IN (SELECT label FROM allowed)
UNION ALL
SELECT 'missing', label FROM allowed WHERE label NOT IN (SELECT label FROM seen)
