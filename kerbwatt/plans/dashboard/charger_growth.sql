-- uses: chargers_rollup
SELECT region_ons, min(quarter) AS first_quarter, max(quarter) AS latest_quarter,
       first(all_chargers ORDER BY quarter) AS first_chargers,
       last(all_chargers ORDER BY quarter) AS latest_chargers,
       latest_chargers - first_chargers AS added,
       CASE WHEN first_chargers > 0 THEN latest_chargers / first_chargers END AS growth_factor
FROM chargers_rollup WHERE all_chargers IS NOT NULL GROUP BY region_ons
