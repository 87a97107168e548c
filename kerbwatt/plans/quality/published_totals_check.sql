-- uses: sheet_grid, column_periods, vehicle_rows
WITH cell AS (
    FROM vehicle_rows JOIN sheet_grid USING (path, sheet, row_no)
    JOIN column_periods USING (path, sheet, col_no)
)
SELECT t.path, t.row_no, t.col_no, t.region_ons, t.period AS quarter, t.figure AS published,
       coalesce(sum(d.figure) FILTER (
           (t.body = 'Total' OR lower(t.body) IS NOT DISTINCT FROM lower(d.body))
           AND (t.fuel = 'Total' OR lower(t.fuel) IS NOT DISTINCT FROM lower(d.fuel))
           AND (t.keeper = 'Total' OR lower(t.keeper) IS NOT DISTINCT FROM lower(d.keeper))
       ), 0) AS detail_sum
FROM (FROM cell WHERE is_total) t LEFT JOIN (FROM cell WHERE NOT is_total) d USING (path, region_ons, col_no)
GROUP BY ALL HAVING abs(published - detail_sum) > 0.5
