-- uses: sheet_grid, row_periods, validate_workbooks
SELECT path, period AS date,
       coalesce(['on street', 'destination', 'en-route', 'other', 'total'][col_no - 2], header) AS location,
       figure AS chargers,
       round_even(figure / nullif(sum(figure) OVER (PARTITION BY path, period), 0) * 1000, 0) / 1000
           AS proportion
FROM sheet_grid JOIN row_periods USING (path, sheet, row_no)
SEMI JOIN (FROM validate_workbooks WHERE status = 'ok') USING (path, sheet)
WHERE sheet = '5' AND col_no BETWEEN 3 AND last_column - 1
