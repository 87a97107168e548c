-- uses: chargers_atomic, chargers_rollup
WITH dropped AS (
    SELECT region_ons, quarter, max(all_chargers) AS published
    FROM charger_counts ANTI JOIN chargers_atomic USING (region_ons, quarter)
    WHERE region_ons IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL
)
SELECT region_ons, quarter, published, all_chargers AS rolled_up,
       coalesce(withheld_rows, 0) AS withheld_rows, rolled_up - published AS difference,
       CASE WHEN difference = 0 THEN 'equal' WHEN difference < 0 THEN 'short'
            WHEN difference > 0 THEN 'over' ELSE 'unknown' END AS status
FROM dropped LEFT JOIN chargers_rollup USING (region_ons, quarter)
