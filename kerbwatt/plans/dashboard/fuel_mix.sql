SELECT region_ons, quarter, fuel_type, vehicles, total_vehicles,
       round_even(vehicles / nullif(total_vehicles, 0) * 1000, 0) / 1000 AS proportion,
       vehicles > 0 AND vehicles = most AS is_leading
FROM vehicle_counts
JOIN (SELECT region_ons, quarter, sum(vehicles)::BIGINT AS total_vehicles, max(vehicles) AS most
      FROM vehicle_counts GROUP BY ALL) USING (region_ons, quarter)
