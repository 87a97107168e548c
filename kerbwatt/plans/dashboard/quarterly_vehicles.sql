-- uses: calendar
SELECT region_ons, last_day, quarter_no, sum(vehicles)::BIGINT AS vehicles
FROM vehicle_counts JOIN calendar USING (quarter)
GROUP BY ALL
