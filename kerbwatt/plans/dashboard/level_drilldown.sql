-- uses: filtered_hierarchy, chargers_atomic
WITH node AS (
    SELECT DISTINCT region_ons,
           [level1, level2, level3, level4, level5, level6][1:unnest(range(1, depth + 1))] AS names
    FROM filtered_hierarchy
)
SELECT quarter, len(names)::INTEGER AS depth, names[1] AS level1, names[2] AS level2,
       names[3] AS level3, names[4] AS level4, names[5] AS level5, names[6] AS level6,
       sum(all_chargers)::BIGINT AS all_chargers, sum(fast_chargers)::BIGINT AS fast_chargers,
       count(*) AS atomic_rows
FROM chargers_atomic JOIN node USING (region_ons)
WHERE quarter IS NOT NULL
GROUP BY quarter, names
