-- Each text of the archive with its notes removed in the ways that the sheets call for.
SELECT value,
       regexp_replace(regexp_replace(value, '\[Note \d+\]$', ''),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS unnoted,
       regexp_replace(regexp_replace(unnoted, '\(.*?\)', '', 'g'),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS plain,
       CASE WHEN length(plain) > 6 THEN left(plain, 3) || right(plain, 3) ELSE plain END AS shortened,
       regexp_replace(regexp_replace(value, '\[.*?\]', '', 'g'),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS unbracketed
FROM (SELECT DISTINCT value FROM sheet_cells)
