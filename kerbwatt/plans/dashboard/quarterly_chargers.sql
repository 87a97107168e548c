-- uses: calendar
SELECT region_ons, first_day, quarter_no, max(all_chargers) AS chargers
FROM charger_counts JOIN calendar USING (quarter)
WHERE region_ons IS NOT NULL AND all_chargers >= 0
GROUP BY ALL
