-- The fewest parent steps between any two related codes.
WITH RECURSIVE walk(ancestor_ons, descendant_ons, distance) USING KEY (ancestor_ons, descendant_ons) AS (
    SELECT DISTINCT region_ons, region_ons, 0 FROM region_lookup WHERE region_ons IS NOT NULL
    UNION ALL
    SELECT DISTINCT w.ancestor_ons, region_ons, w.distance + 1
    FROM walk w JOIN region_lookup ON parent_ons = w.descendant_ons
    WHERE region_ons IS NOT NULL AND NOT EXISTS (
        FROM recurring.walk seen
        WHERE seen.ancestor_ons = w.ancestor_ons AND seen.descendant_ons = region_ons)
)
FROM walk
