-- uses: sheet_grid, column_periods, vehicle_rows, replace_with_latest_release
SELECT url, region_ons, period AS quarter, coalesce(sum(figure), 0) AS vehicles,
       coalesce(sum(figure) FILTER (lower(keeper) = 'company'), 0) AS company_vehicles,
       CASE WHEN vehicles > 0 THEN company_vehicles / vehicles END AS company_share
FROM vehicle_rows JOIN (SELECT DISTINCT url, path FROM replace_with_latest_release) USING (path)
JOIN sheet_grid USING (path, sheet, row_no) JOIN column_periods USING (path, sheet, col_no)
WHERE NOT is_total AND fuel IS NOT NULL AND period >= DATE '2019-10-01'
GROUP BY url, region_ons, period
