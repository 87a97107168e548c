-- uses: sheet_grid, column_periods, vehicle_rows
SELECT path, region_ons, period AS quarter, upper(fuel[1]) || lower(fuel[2:]) AS fuel_type,
       coalesce(sum(figure), 0) AS vehicles
FROM vehicle_rows JOIN sheet_grid USING (path, sheet, row_no) JOIN column_periods USING (path, sheet, col_no)
WHERE NOT is_total AND fuel IS NOT NULL AND period >= DATE '2019-10-01'
GROUP BY ALL
