-- Note text with tags and special characters removed, length capped, trimmed.
WITH a AS (SELECT row_id, regexp_replace(regexp_replace(coalesce(text, ''), '<[^>]*>', '', 'g'),
                                       '[^\pL\pN_\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}.,!?\-]', '', 'g') AS t FROM noteevents),
b AS (SELECT row_id, CASE WHEN length(t) > 10000 THEN substr(t, 1, 10000) || '...' ELSE t END AS t FROM a)
SELECT row_id, regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS sanitized FROM b
