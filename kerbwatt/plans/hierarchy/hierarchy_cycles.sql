-- uses: region_distances
SELECT up.descendant_ons AS region_ons, min(up.ancestor_ons) AS cycle_id, count(*) AS members,
       CASE WHEN up.descendant_ons IN (SELECT parent_ons FROM region_lookup l WHERE l.region_ons = parent_ons)
            THEN 1 ELSE min(nullif(up.distance + down.distance, 0)) END AS shortest_loop
FROM region_distances up
JOIN region_distances down
  ON down.ancestor_ons = up.descendant_ons AND down.descendant_ons = up.ancestor_ons
GROUP BY up.descendant_ons
HAVING count(*) > 1
    OR up.descendant_ons IN (SELECT parent_ons FROM region_lookup l WHERE l.region_ons = parent_ons)
