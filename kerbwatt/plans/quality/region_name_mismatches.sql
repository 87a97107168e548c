-- uses: sheet_grid, cleaned_texts, validate_workbooks
WITH named AS (
    SELECT DISTINCT path, sheet,
           max(value) FILTER (header = 'Local authority / region code') AS region_ons,
           max(unnoted) FILTER (header = 'Local authority / region name') AS name
    FROM sheet_grid LEFT JOIN cleaned_texts USING (value)
    WHERE row_no > 3 AND path IN (
        SELECT path FROM validate_workbooks WHERE sheet IN ('1a', '1b')
        GROUP BY path HAVING bool_and(status = 'ok'))
    GROUP BY path, sheet, row_no HAVING region_ons IS NOT NULL
)
SELECT path, region_ons, a.name AS name_all, b.name AS name_fast,
       CASE WHEN b.sheet IS NULL THEN 'only_all' WHEN a.sheet IS NULL THEN 'only_fast'
            ELSE 'name_differs' END AS problem
FROM (FROM named WHERE sheet = '1a') a FULL JOIN (FROM named WHERE sheet = '1b') b USING (path, region_ons)
WHERE a.sheet IS NULL OR b.sheet IS NULL OR a.name IS DISTINCT FROM b.name
