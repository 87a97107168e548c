-- uses: evs_atomic, region_closure
SELECT ancestor_ons AS region_ons, quarter, fuel_type,
       sum(vehicles)::BIGINT AS vehicles, count(*) AS atomic_rows
FROM evs_atomic a JOIN region_closure ON descendant_ons = a.region_ons
GROUP BY ancestor_ons, quarter, fuel_type
