-- uses: published_rates
WITH implied AS (
    SELECT region_ons, quarter, max(all_chargers) AS chargers, rate,
           chargers / rate * 100000 AS population
    FROM charger_counts JOIN published_rates USING (region_ons, quarter)
    WHERE all_chargers > 0 AND rate > 0
    GROUP BY region_ons, quarter, rate
),
usual AS (SELECT region_ons, median(population) AS usual_population FROM implied GROUP BY ALL)
SELECT *, rate * usual_population / 100000 AS count_by_rate
FROM implied JOIN usual USING (region_ons)
WHERE population > 2 * usual_population OR usual_population > 2 * population
