-- uses: load_chargers
SELECT url, c.*
FROM load_chargers c JOIN workbooks USING (path)
QUALIFY rank() OVER (PARTITION BY url ORDER BY published_at DESC, path DESC) = 1
