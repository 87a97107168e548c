-- uses: release_figures
WITH newest AS (
    FROM release_figures
    QUALIFY rank() OVER (PARTITION BY url ORDER BY published_at DESC, path DESC) = 1
)
SELECT region_ons, quarter, count(*) AS pages,
       min(all_chargers) AS lowest, first(path ORDER BY all_chargers, path) AS lowest_path,
       max(all_chargers) AS highest, last(path ORDER BY all_chargers, path) AS highest_path
FROM newest WHERE all_chargers IS NOT NULL
GROUP BY region_ons, quarter HAVING lowest < highest
