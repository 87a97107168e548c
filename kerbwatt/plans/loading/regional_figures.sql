-- uses: sheet_grid, cleaned_texts, column_periods
-- One figure per row and period of the four sheets that have a row per region.
WITH body AS (FROM sheet_grid WHERE sheet IN ('1a', '1b', '2a', '2b') AND row_no > 3),
region AS (
    SELECT path, sheet, row_no,
           max(value) FILTER (starts_with(header, 'Local authority / region code')) AS region_ons,
           max(unnoted) FILTER (header = 'Local authority / region name') AS region_name
    FROM body LEFT JOIN cleaned_texts USING (value) GROUP BY ALL
)
SELECT path, sheet, region_ons, region_name, period AS quarter, figure
FROM body JOIN column_periods USING (path, sheet, col_no) JOIN region USING (path, sheet, row_no)
