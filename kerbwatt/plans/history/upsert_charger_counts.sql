-- uses: load_chargers
WITH stored AS (
    SELECT DISTINCT ON (region_ons, quarter) *, true AS present FROM charger_counts
    ORDER BY all_chargers DESC NULLS LAST, fast_chargers DESC NULLS LAST
),
incoming AS (
    SELECT DISTINCT ON (region_ons, quarter) * FROM load_chargers JOIN workbooks USING (path)
    ORDER BY published_at DESC, path DESC, all_chargers DESC NULLS LAST, fast_chargers DESC NULLS LAST
)
SELECT region_ons, quarter,
       CASE WHEN path IS NULL THEN s.all_chargers ELSE i.all_chargers END AS all_chargers,
       CASE WHEN path IS NULL THEN s.fast_chargers ELSE i.fast_chargers END AS fast_chargers,
       CASE WHEN path IS NULL THEN 'kept' WHEN present IS NULL THEN 'inserted'
            WHEN s.all_chargers IS DISTINCT FROM i.all_chargers
              OR s.fast_chargers IS DISTINCT FROM i.fast_chargers THEN 'updated'
            ELSE 'unchanged' END AS action,
       path
FROM stored s FULL JOIN incoming i USING (region_ons, quarter)
WHERE region_ons IS NOT NULL AND quarter IS NOT NULL
