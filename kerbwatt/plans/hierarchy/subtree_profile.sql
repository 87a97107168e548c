-- uses: region_distances
WITH below AS (
    SELECT *, distance > 0 AND descendant_ons NOT IN (
        SELECT parent_ons FROM region_lookup WHERE parent_ons <> region_ons) AS is_leaf
    FROM region_distances
)
SELECT ancestor_ons AS region_ons, count(*) FILTER (distance = 1) AS children,
       count(*) - 1 AS descendants, count(*) FILTER (is_leaf) AS leaves,
       min(distance) FILTER (is_leaf) AS nearest_leaf, max(distance) FILTER (is_leaf) AS farthest_leaf
FROM below GROUP BY ALL
