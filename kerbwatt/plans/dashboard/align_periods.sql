-- uses: calendar
SELECT region_ons, quarter, last_day AS global_date, all_chargers, fast_chargers
FROM charger_counts JOIN calendar USING (quarter)
WHERE last_day IN (SELECT last_day FROM vehicle_counts JOIN calendar USING (quarter))
