-- uses: published_pairs
WITH kept AS (FROM published_pairs WHERE vehicles > 0 AND chargers > 0),
line AS (
    SELECT quarter, covar_pop(ln(vehicles), ln(chargers)) / var_pop(ln(vehicles)) AS elasticity,
           avg(ln(vehicles)) AS mean_x, avg(ln(chargers)) AS mean_y
    FROM kept GROUP BY quarter HAVING count(DISTINCT vehicles) > 1
)
SELECT region_ons, quarter, vehicles, chargers, elasticity,
       exp(mean_y + elasticity * (ln(vehicles) - mean_x)) AS expected_chargers,
       chargers / expected_chargers AS supply_ratio
FROM kept JOIN line USING (quarter)
