-- uses: load_chargers, load_ev_registrations
SELECT * FROM (
    SELECT 'chargers' AS table_name, path, region_ons, quarter, NULL::VARCHAR AS fuel_type,
           all_chargers AS figure, fast_chargers
    FROM load_chargers
    UNION ALL
    SELECT 'ev_registrations', path, region_ons, quarter, fuel_type, vehicles, NULL
    FROM load_ev_registrations
) JOIN workbooks USING (path)
QUALIFY row_number() OVER (
    PARTITION BY table_name, path, region_ons, quarter, fuel_type
    ORDER BY figure DESC NULLS LAST, fast_chargers DESC NULLS LAST
) = 1
