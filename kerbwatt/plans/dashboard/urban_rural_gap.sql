-- uses: load_urban_rural
WITH newest AS (
    SELECT DISTINCT ON (url) url, path FROM workbooks SEMI JOIN load_urban_rural USING (path)
    ORDER BY published_at DESC, path DESC
),
split AS (
    SELECT url, date, sum(chargers) FILTER (area_type = 'Rural') AS rural_chargers,
           sum(chargers) FILTER (area_type = 'Urban') AS urban_chargers,
           CASE WHEN rural_chargers + urban_chargers > 0
                THEN rural_chargers / (rural_chargers + urban_chargers) END AS rural_share
    FROM load_urban_rural JOIN newest USING (path) GROUP BY url, date
)
SELECT *, rural_share - arg_min(rural_share, date) OVER (PARTITION BY url) AS share_change FROM split
