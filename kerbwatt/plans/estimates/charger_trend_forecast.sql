-- uses: quarterly_chargers
-- The normal equations, solved in whole numbers.
WITH moment AS (
    SELECT region_ons, count(*) AS n, sum(quarter_no) AS sx, sum(chargers) AS sy,
           n * sum(quarter_no * chargers::HUGEINT) - sx * sy AS sxy,
           n * sum(quarter_no * quarter_no) - sx * sx AS sxx,
           max(quarter_no) + 4 AS target, max(first_day) AS latest
    FROM quarterly_chargers GROUP BY region_ons
)
SELECT region_ons, n AS observations, sxy / sxx AS slope,
       (latest + INTERVAL 1 YEAR)::DATE AS forecast_quarter,
       (sy * sxx + sxy * (n * target - sx)) / (n * sxx) AS forecast
FROM moment WHERE n >= 4
