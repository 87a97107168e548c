-- uses: vehicles_per_charger
WITH served AS (FROM vehicles_per_charger v WHERE v.vehicles_per_charger > 0)
SELECT quarter, side, region_ons, place::INTEGER AS rank, vehicles, chargers, vehicles_per_charger
FROM (
    SELECT *, 'highest' AS side,
           rank() OVER (PARTITION BY quarter ORDER BY vehicles_per_charger DESC) AS place
    FROM served
    UNION ALL
    SELECT *, 'lowest', rank() OVER (PARTITION BY quarter ORDER BY vehicles_per_charger) FROM served
)
WHERE place <= 10
