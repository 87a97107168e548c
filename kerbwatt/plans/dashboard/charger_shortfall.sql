-- uses: quarterly_chargers, quarterly_vehicles, region_closure
WITH inside AS (
    SELECT ancestor_ons, region_ons, last_day AS quarter, vehicles, chargers,
           greatest(ceil(vehicles / 10) - chargers, 0) AS needed
    FROM quarterly_vehicles LEFT JOIN quarterly_chargers USING (region_ons, quarter_no)
    JOIN region_closure ON descendant_ons = region_ons
)
SELECT ancestor_ons AS region_ons, quarter, count(*) AS areas,
       count(*) FILTER (needed > 0) AS areas_short, count(*) - count(chargers) AS areas_unknown,
       sum(if(chargers IS NULL, 0, vehicles))::BIGINT AS vehicles_assessed,
       sum(if(chargers IS NULL, vehicles, 0))::BIGINT AS vehicles_unassessed,
       sum(chargers)::BIGINT AS chargers, sum(needed)::BIGINT AS chargers_needed
FROM inside i
WHERE NOT EXISTS (
    FROM inside f
    WHERE f.ancestor_ons = i.region_ons AND f.quarter = i.quarter AND f.region_ons <> f.ancestor_ons
)
GROUP BY ancestor_ons, quarter
