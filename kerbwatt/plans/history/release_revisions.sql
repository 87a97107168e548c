-- uses: release_figures
WITH step AS (
    SELECT path AS later, lag(path) OVER page AS earlier, lag(max(quarter)) OVER page AS horizon
    FROM release_figures GROUP BY url, published_at, path
    WINDOW page AS (PARTITION BY url ORDER BY published_at, path)
),
old AS (FROM step JOIN release_figures ON path = earlier),
new AS (FROM step JOIN release_figures ON path = later AND quarter <= horizon)
SELECT later AS path, region_ons, quarter, earlier AS previous_path,
       CASE WHEN old.path IS NULL THEN 'added' WHEN new.path IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       old.all_chargers AS old_chargers, new.all_chargers AS new_chargers
FROM old FULL JOIN new USING (later, earlier, region_ons, quarter)
WHERE old.path IS NULL OR new.path IS NULL OR old.all_chargers IS DISTINCT FROM new.all_chargers
