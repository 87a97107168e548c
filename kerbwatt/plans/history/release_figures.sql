-- uses: load_chargers
SELECT url, published_at, path, region_ons, quarter, max(all_chargers) AS all_chargers
FROM load_chargers JOIN workbooks USING (path)
WHERE region_ons IS NOT NULL
GROUP BY ALL
