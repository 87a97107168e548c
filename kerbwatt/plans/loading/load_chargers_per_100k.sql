-- uses: regional_figures, validate_workbooks
SELECT a.path, a.region_ons, a.region_name, a.quarter,
       round_even(a.figure * 100, 0) / 100 AS all_chargers,
       round_even(b.figure * 100, 0) / 100 AS fast_chargers,
       round_even((all_chargers - fast_chargers) * 100, 0) / 100 AS other_chargers
FROM (FROM regional_figures WHERE sheet = '2a') a
LEFT JOIN (FROM regional_figures WHERE sheet = '2b') b
       ON a.path = b.path AND a.quarter = b.quarter AND a.region_ons IS NOT DISTINCT FROM b.region_ons
WHERE a.path IN (
    SELECT path FROM validate_workbooks WHERE sheet IN ('2a', '2b')
    GROUP BY path HAVING bool_and(status = 'ok'))
