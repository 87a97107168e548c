-- Every listed row of every sheet, filled to the sheet's last column, with its header and its number.
WITH size AS (
    SELECT path, sheet, max(row_no) AS last_row, max(col_no) AS last_column
    FROM sheet_cells GROUP BY ALL
),
place AS (
    SELECT path, sheet, row_no, last_row, last_column, unnest(range(1, last_column + 1))::INTEGER AS col_no
    FROM (SELECT DISTINCT path, sheet, row_no FROM sheet_cells) JOIN size USING (path, sheet)
)
SELECT p.*, c.kind, c.value, h.value AS header, h.kind AS header_kind,
       CASE WHEN regexp_full_match(c.value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(c.value AS DOUBLE) END AS figure
FROM place p
LEFT JOIN sheet_cells c USING (path, sheet, row_no, col_no)
LEFT JOIN sheet_cells h
       ON (h.path, h.sheet, h.col_no) = (p.path, p.sheet, p.col_no)
      AND h.row_no = CASE WHEN p.sheet = 'VEH0142' THEN 5 WHEN p.sheet IN ('4', '5', '6a') THEN 4 ELSE 3 END
