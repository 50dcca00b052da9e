SELECT *, ts::DATE AS day, nullif(split_part(split_part(request, ' ', 2), '?', 1), '') AS path
FROM decoded_access
WHERE reject_reason IS NULL
