-- uses: load_devices_speeds
WITH day AS (
    SELECT path, date, sum(chargers) AS total,
           coalesce(sum(chargers) FILTER (speed IN ('Rapid', 'Ultra rapid')), 0) AS rapid
    FROM load_devices_speeds GROUP BY ALL
)
SELECT path, min(date) AS first_date, max(date) AS latest_date,
       first(rapid ORDER BY date) AS first_rapid, last(rapid ORDER BY date) AS latest_rapid,
       first(rapid / total ORDER BY date) AS first_share,
       last(rapid / total ORDER BY date) AS latest_share,
       CASE WHEN first_rapid > 0 THEN latest_rapid / first_rapid END AS volume_factor,
       latest_share - first_share AS share_change
FROM day WHERE total > 0 GROUP BY path
