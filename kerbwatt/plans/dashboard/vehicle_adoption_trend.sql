-- uses: quarterly_vehicles
SELECT v.region_ons, v.last_day AS quarter, v.vehicles, v.vehicles - q.vehicles AS quarter_change,
       v.vehicles - y.vehicles AS year_change,
       CASE WHEN y.vehicles > 0 THEN year_change / y.vehicles END AS year_growth
FROM quarterly_vehicles v
LEFT JOIN quarterly_vehicles q ON q.region_ons = v.region_ons AND q.quarter_no = v.quarter_no - 1
LEFT JOIN quarterly_vehicles y ON y.region_ons = v.region_ons AND y.quarter_no = v.quarter_no - 4
