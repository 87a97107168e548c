-- uses: published_pairs
SELECT *, CASE WHEN chargers > 0 THEN vehicles / chargers END AS vehicles_per_charger FROM published_pairs
