WITH positive AS (FROM vehicle_counts WHERE vehicles > 0)
SELECT z.region_ons, z.quarter, z.fuel_type, p.vehicles AS previous_value, n.vehicles AS next_value,
       (p.vehicles * (n.quarter - z.quarter) + n.vehicles * (z.quarter - p.quarter))
           / (n.quarter - p.quarter) AS suggested
FROM (FROM vehicle_counts WHERE vehicles = 0) z
ASOF JOIN positive p
    ON p.region_ons = z.region_ons AND p.fuel_type = z.fuel_type AND p.quarter < z.quarter
ASOF JOIN positive n
    ON n.region_ons = z.region_ons AND n.fuel_type = z.fuel_type AND n.quarter > z.quarter
