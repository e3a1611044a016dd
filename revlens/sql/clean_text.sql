-- Whitespace runs collapsed to one space, ends stripped.
SELECT seq,
       regexp_replace(regexp_replace(text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS cleaned
FROM source_reviews
