-- uses: chargers_atomic, evs_atomic
WITH figure AS (
    SELECT 'chargers' AS source, false AS atomic, region_ons, quarter, all_chargers AS n FROM charger_counts
    UNION ALL SELECT 'chargers', true, region_ons, quarter, all_chargers FROM chargers_atomic
    UNION ALL SELECT 'vehicles', false, region_ons, quarter, vehicles FROM vehicle_counts
    UNION ALL SELECT 'vehicles', true, region_ons, quarter, vehicles FROM evs_atomic
)
SELECT source, quarter, count(*) FILTER (NOT atomic) AS all_rows, count(*) FILTER (atomic) AS atomic_rows,
       count(DISTINCT region_ons) - count(DISTINCT region_ons) FILTER (atomic) AS covered_regions,
       coalesce(sum(n) FILTER (NOT atomic), 0)::BIGINT AS plain_sum,
       coalesce(sum(n) FILTER (atomic), 0)::BIGINT AS atomic_sum,
       CASE WHEN atomic_sum > 0 THEN plain_sum / atomic_sum END AS inflation
FROM figure WHERE quarter IS NOT NULL GROUP BY source, quarter
