-- uses: region_closure, filtered_hierarchy, chargers_atomic, evs_atomic
SELECT 'region_closure' AS model, count(*) AS row_count,
       count(DISTINCT descendant_ons) AS region_count, NULL::BIGINT AS measure_sum
FROM region_closure
UNION ALL
SELECT 'filtered_hierarchy', count(*), count(DISTINCT region_ons), sum(depth)::BIGINT FROM filtered_hierarchy
UNION ALL
SELECT 'chargers_atomic', count(*), count(DISTINCT region_ons), sum(all_chargers)::BIGINT FROM chargers_atomic
UNION ALL
SELECT 'evs_atomic', count(*), count(DISTINCT region_ons), sum(vehicles)::BIGINT FROM evs_atomic
