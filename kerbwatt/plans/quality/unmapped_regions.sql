WITH unmapped AS (
    SELECT code,
           (SELECT list(DISTINCT region_ons) FROM region_lookup
            WHERE lower(trim(region_ons, ' ')) = lower(trim(code, ' '))) AS by_code,
           (SELECT list(DISTINCT l.region_ons)
            FROM charger_counts c JOIN region_lookup l
              ON lower(trim(l.region_name, ' ')) = lower(trim(c.region_name, ' '))
            WHERE c.region_ons = code AND l.region_ons IS NOT NULL) AS by_name
    FROM (SELECT region_ons AS code FROM charger_counts UNION SELECT region_ons FROM vehicle_counts
          EXCEPT SELECT region_ons FROM region_lookup)
    WHERE code IS NOT NULL
)
SELECT code AS region_ons,
       (SELECT count(*) FROM charger_counts c WHERE c.region_ons = code) AS charger_rows,
       (SELECT count(*) FROM vehicle_counts v WHERE v.region_ons = code) AS vehicle_rows,
       CASE WHEN len(by_code) = 1 THEN by_code[1] WHEN len(by_name) = 1 THEN by_name[1] END AS suggested_ons,
       CASE WHEN len(by_code) = 1 THEN 'code' WHEN len(by_name) = 1 THEN 'name' END AS matched_by
FROM unmapped
