-- uses: calendar, quarterly_vehicles
SELECT region_ons, last_day AS quarter, vehicles, max(all_chargers) AS chargers
FROM charger_counts JOIN calendar USING (quarter) JOIN quarterly_vehicles USING (region_ons, last_day)
WHERE all_chargers IS NOT NULL
GROUP BY region_ons, last_day, vehicles
