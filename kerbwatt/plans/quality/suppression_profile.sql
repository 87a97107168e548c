-- uses: sheet_grid
WITH positions AS (
    SELECT *, count(*) OVER (PARTITION BY sheet) AS all_cells
    FROM sheet_grid
    WHERE sheet IN ('1a', '1b', '2a', '2b') AND row_no >= 4 AND col_no >= 3
       OR sheet = '4' AND row_no >= 12 AND col_no BETWEEN 3 AND 6
       OR sheet = '5' AND row_no >= 5 AND col_no BETWEEN 3 AND 6
       OR sheet = '6a' AND row_no >= 5 AND col_no >= 2
       OR sheet = 'VEH0142' AND row_no >= 6 AND col_no >= 8
)
SELECT sheet, regexp_replace(coalesce(value, ''), '\d+', '9', 'g') AS marker, count(*) AS cells,
       count(DISTINCT path) AS workbooks, count(*) / max(all_cells) AS share
FROM positions
WHERE regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') IS NOT TRUE
GROUP BY ALL
