-- uses: calendar, chargers_rollup, vehicles_rollup
WITH current AS (
    SELECT quarter FROM calendar
    WHERE first_day = (SELECT date_trunc('quarter', max(quarter)) FROM vehicle_counts)
),
v AS (
    SELECT region_ons, sum(vehicles)::BIGINT AS vehicles
    FROM vehicles_rollup JOIN current USING (quarter) GROUP BY ALL
),
c AS (
    SELECT region_ons, sum(all_chargers)::BIGINT AS chargers, sum(fast_chargers)::BIGINT AS fast_chargers
    FROM chargers_rollup JOIN current USING (quarter) GROUP BY ALL
),
r AS (
    SELECT region_ons, max(all_chargers) AS chargers_per_100k
    FROM charger_rates JOIN current USING (quarter) WHERE isfinite(all_chargers) GROUP BY ALL
)
SELECT region_ons, region_name, (SELECT max(quarter) FROM vehicle_counts) AS global_date,
       vehicles, chargers, fast_chargers,
       CASE WHEN chargers > 0 THEN vehicles / chargers END AS vehicles_per_charger,
       CASE WHEN chargers > 0 THEN fast_chargers / chargers END AS fast_share, chargers_per_100k
FROM (SELECT region_ons, min(region_name) AS region_name FROM region_lookup GROUP BY ALL)
LEFT JOIN v USING (region_ons) LEFT JOIN c USING (region_ons) LEFT JOIN r USING (region_ons)
WHERE region_ons IS NOT NULL
