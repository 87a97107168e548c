-- uses: load_devices_speeds, load_devices_locations, load_urban_rural, validate_workbooks
WITH speed AS (
    SELECT path, date, sum(chargers) AS by_speed FROM load_devices_speeds
    GROUP BY ALL HAVING count(*) = 4 AND count(chargers) = 4
),
place AS (
    SELECT path, date, sum(chargers) AS by_location FROM load_devices_locations
    WHERE location IN ('on street', 'destination', 'en-route', 'other')
    GROUP BY ALL HAVING count(*) = 4 AND count(chargers) = 4
),
area AS (
    SELECT path, date, sum(chargers) AS by_area_type FROM load_urban_rural
    WHERE area_type IN ('Rural', 'Urban', 'Unknown')
    GROUP BY ALL HAVING count(*) = 3 AND count(chargers) = 3 AND count(DISTINCT area_type) = 3
)
SELECT path, date, by_speed, by_location, by_area_type,
       greatest(by_speed, by_location, by_area_type)
           - least(by_speed, by_location, by_area_type) AS gap
FROM speed FULL JOIN place USING (path, date) FULL JOIN area USING (path, date)
WHERE gap > abs(greatest(by_speed, by_location, by_area_type)) * 0.01
  AND path NOT IN (
      SELECT path FROM validate_workbooks WHERE sheet IN ('4', '5', '6a') AND status <> 'ok'
  )
