-- uses: regional_figures, validate_workbooks
SELECT a.path, a.region_ons, a.region_name, a.quarter, a.figure AS all_chargers,
       CASE WHEN b.quarter = DATE '2023-04-01' AND contains(b.region_name, 'Portsmouth') THEN 7
            ELSE b.figure END AS fast_chargers,
       all_chargers - fast_chargers AS other_chargers
FROM (FROM regional_figures WHERE sheet = '1a') a
LEFT JOIN (FROM regional_figures WHERE sheet = '1b') b
       ON a.path = b.path AND a.quarter = b.quarter AND a.region_ons IS NOT DISTINCT FROM b.region_ons
WHERE a.path IN (
    SELECT path FROM validate_workbooks WHERE sheet IN ('1a', '1b')
    GROUP BY path HAVING bool_and(status = 'ok'))
