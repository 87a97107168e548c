-- uses: stated_figures, region_closure
WITH newest AS (
    FROM stated_figures
    JOIN (SELECT DISTINCT last_day(landed_at) AS as_of FROM workbooks) ON landed_at::DATE <= as_of
    QUALIFY rank() OVER (PARTITION BY as_of, table_name, url ORDER BY published_at DESC, path DESC) = 1
),
settled AS (
    SELECT *, count(DISTINCT path) OVER area AS pages FROM newest WHERE region_ons IS NOT NULL
    WINDOW area AS (PARTITION BY as_of, table_name, region_ons, quarter)
    QUALIFY rank() OVER (area ORDER BY published_at DESC, path DESC) = 1
)
SELECT as_of, table_name, region_ons, quarter, fuel_type, figure, fast_chargers, path, pages,
       NOT EXISTS (
           FROM settled below JOIN region_closure ON descendant_ons = below.region_ons
           WHERE ancestor_ons = s.region_ons AND ancestor_ons <> descendant_ons
             AND below.as_of = s.as_of AND below.table_name = s.table_name AND below.quarter = s.quarter
       ) AS is_atomic
FROM settled s
