-- uses: region_closure, filtered_hierarchy
WITH by_code AS (
    SELECT descendant_ons AS code, list_distinct(list(region_name)) AS coded
    FROM region_closure JOIN region_lookup ON region_ons = ancestor_ons
    WHERE descendant_ons IS NOT NULL GROUP BY ALL
),
by_name AS (
    SELECT region_ons AS code, count(*) AS paths,
           list_distinct(flatten(list([level1, level2, level3, level4, level5, level6]))) AS named
    FROM filtered_hierarchy GROUP BY ALL
)
SELECT code AS region_ons,
       CASE WHEN paths IS NULL THEN 'not_in_levels' ELSE 'ancestors_differ' END AS problem,
       coalesce(paths, 0) AS level_rows,
       len(coded) - len(list_intersect(coded, coalesce(named, []))) AS only_by_code,
       len(coalesce(named, [])) - len(list_intersect(coded, coalesce(named, []))) AS only_by_name
FROM by_code LEFT JOIN by_name USING (code)
WHERE paths IS NULL OR list_sort(coded) <> list_sort(named)
