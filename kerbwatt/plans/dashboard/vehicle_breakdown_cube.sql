-- uses: sheet_grid, column_periods, vehicle_rows, region_distances
WITH kept AS (FROM vehicle_rows WHERE NOT is_total AND fuel IS NOT NULL),
covered AS (
    SELECT path, ancestor_ons AS region_ons
    FROM kept JOIN region_distances ON descendant_ons = region_ons AND distance > 0
),
finest AS (
    SELECT path, period AS quarter, body AS body_type, upper(fuel[1]) || lower(fuel[2:]) AS fuel_type,
           upper(keeper[1]) || lower(keeper[2:]) AS keepership, figure
    FROM kept ANTI JOIN covered USING (path, region_ons)
    JOIN sheet_grid USING (path, sheet, row_no) JOIN column_periods USING (path, sheet, col_no)
    WHERE period >= DATE '2019-10-01'
)
SELECT path, quarter, grouping(body_type, fuel_type, keepership)::INTEGER AS summed_over,
       body_type, fuel_type, keepership, coalesce(sum(figure), 0) AS vehicles
FROM finest GROUP BY path, quarter, CUBE (body_type, fuel_type, keepership)
