-- uses: published_rates
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY quarter ORDER BY rate DESC) AS rank,
           (rank() OVER (PARTITION BY quarter ORDER BY rate) - 1) / count(*) OVER (PARTITION BY quarter)
               AS share_below
    FROM published_rates
)
SELECT now.*, earlier.rank - now.rank AS places_gained
FROM ranked now
LEFT JOIN ranked earlier
       ON earlier.region_ons = now.region_ons AND earlier.quarter = now.quarter - INTERVAL 3 MONTH
