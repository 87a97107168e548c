-- uses: region_distances
SELECT ancestor_ons AS region_ons, year(quarter)::INTEGER AS year,
       count(DISTINCT descendant_ons) AS reporting_areas
FROM charger_counts c JOIN region_distances ON descendant_ons = c.region_ons AND distance > 0
WHERE quarter IS NOT NULL AND all_chargers IS NOT NULL
GROUP BY ancestor_ons, year
