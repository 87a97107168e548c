-- uses: calendar
WITH c AS (
    SELECT DISTINCT region_ons, last_day FROM charger_counts JOIN calendar USING (quarter)
    WHERE region_ons IS NOT NULL AND all_chargers IS NOT NULL
),
v AS (SELECT DISTINCT region_ons, last_day FROM vehicle_counts JOIN calendar USING (quarter))
SELECT region_ons, max(c.last_day) AS last_charger_quarter, max(v.last_day) AS last_vehicle_quarter,
       max(c.last_day) FILTER (c.last_day = v.last_day) AS last_common_quarter,
       date_diff('quarter', last_vehicle_quarter, last_charger_quarter)::INTEGER AS lag_quarters,
       count(*) FILTER (c.last_day = v.last_day) AS common_quarters
FROM c FULL JOIN v USING (region_ons, last_day)
GROUP BY region_ons
