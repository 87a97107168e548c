-- uses: load_ev_registrations
SELECT url, region_ons, quarter, fuel_type, vehicles, path
FROM load_ev_registrations JOIN workbooks USING (path)
QUALIFY rank() OVER (PARTITION BY url ORDER BY published_at DESC, path DESC) = 1
