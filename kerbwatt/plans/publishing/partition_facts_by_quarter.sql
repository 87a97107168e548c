SELECT 'chargers' AS table_name, quarter, count(*) AS row_count,
       count(DISTINCT region_ons) AS region_count, sum(all_chargers)::BIGINT AS measure_sum
FROM charger_counts GROUP BY quarter
UNION ALL
SELECT 'ev_registrations', quarter, count(*), count(DISTINCT region_ons), sum(vehicles)::BIGINT
FROM vehicle_counts GROUP BY quarter
