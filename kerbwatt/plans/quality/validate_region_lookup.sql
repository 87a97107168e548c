WITH tested AS (
    SELECT region_ons,
           region_ons IS NULL AS null_code,
           region_name IS NULL AS null_name,
           count(*) OVER (PARTITION BY region_ons, region_name, parent, parent_ons) > 1 AS repeated_row,
           (SELECT count(DISTINCT o.parent_ons) FROM region_lookup o WHERE o.region_ons = l.region_ons) > 1
               AS several_parents,
           parent_ons = region_ons AS self_parent,
           parent_ons IS NOT NULL AND NOT EXISTS (FROM region_lookup o WHERE o.region_ons = l.parent_ons)
               AS unknown_parent,
           (parent IS NULL) <> (parent_ons IS NULL) AS half_parent,
           parent IS NOT NULL AND EXISTS (FROM region_lookup o WHERE o.region_ons = l.parent_ons)
               AND NOT EXISTS (
                   FROM region_lookup o WHERE o.region_ons = l.parent_ons AND o.region_name = l.parent)
               AS parent_name_differs,
           region_name = parent AS named_like_parent,
           (SELECT count(DISTINCT o.region_ons) FROM region_lookup o WHERE o.region_name = l.region_name) > 1
               AS shared_name
    FROM region_lookup l
)
SELECT region_ons, problem, count(*) AS row_count
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (region_ons)) INTO NAME problem VALUE applies)
WHERE applies GROUP BY ALL
