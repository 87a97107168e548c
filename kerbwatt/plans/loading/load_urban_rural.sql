-- uses: sheet_grid, cleaned_texts, column_periods, validate_workbooks
WITH body AS (
    FROM sheet_grid SEMI JOIN (FROM validate_workbooks WHERE status = 'ok') USING (path, sheet)
    WHERE sheet = '6a' AND row_no > 4 AND row_no < last_row
),
label AS (
    SELECT path, row_no, unbracketed AS label
    FROM body ANTI JOIN column_periods USING (path, sheet, col_no) LEFT JOIN cleaned_texts USING (value)
)
SELECT path, period AS date,
       CASE label WHEN 'Total charging devices in rural areas' THEN 'Rural'
                  WHEN 'Total charging devices in urban areas' THEN 'Urban'
                  WHEN 'Unknown classification' THEN 'Unknown' ELSE label END AS area_type,
       figure AS chargers,
       round_even(figure / nullif(sum(figure) OVER (PARTITION BY path, period), 0) * 1000, 0) / 1000
           AS proportion
FROM body JOIN column_periods USING (path, sheet, col_no) JOIN label USING (path, row_no)
