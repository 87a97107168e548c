SELECT region_ons, quarter, max(all_chargers) AS rate
FROM charger_rates
WHERE region_ons IS NOT NULL AND quarter IS NOT NULL AND isfinite(all_chargers) AND all_chargers >= 0
GROUP BY ALL
