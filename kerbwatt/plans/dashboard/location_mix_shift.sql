-- uses: load_devices_locations
WITH share AS (
    SELECT path, date, location, sum(chargers) / sum(sum(chargers)) OVER same_day AS share
    FROM load_devices_locations
    WHERE location IN ('on street', 'destination', 'en-route', 'other')
    GROUP BY path, date, location
    WINDOW same_day AS (PARTITION BY path, date)
    QUALIFY sum(sum(chargers)) OVER same_day > 0
        AND sum(count(*) - count(chargers)) OVER same_day = 0
)
SELECT path, location, min(date) AS first_date, max(date) AS latest_date,
       first(share ORDER BY date) AS first_share, last(share ORDER BY date) AS latest_share,
       latest_share - first_share AS share_change
FROM share GROUP BY path, location
