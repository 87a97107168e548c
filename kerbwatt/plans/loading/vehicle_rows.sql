-- uses: sheet_grid, validate_workbooks
-- The labels of each row of an accepted vehicle sheet that names a known region.
SELECT path, sheet, row_no,
       max(value) FILTER (header = 'ONS Code') AS region_ons,
       max(value) FILTER (header = 'BodyType') AS body,
       max(value) FILTER (header = 'Fuel') AS fuel,
       max(value) FILTER (header = 'Keepership') AS keeper,
       coalesce('Total' IN (body, fuel, keeper), false) AS is_total
FROM sheet_grid SEMI JOIN (FROM validate_workbooks WHERE status = 'ok') USING (path, sheet)
WHERE sheet = 'VEH0142' AND row_no > 5
GROUP BY path, sheet, row_no HAVING region_ons <> '[z]'
