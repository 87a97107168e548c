-- uses: release_figures
-- Within a run, a release's number and its count among equal figures rise in step.
WITH release AS (
    SELECT max(path) AS path, row_number() OVER page AS number, lead(published_at) OVER page AS until
    FROM release_figures GROUP BY url, published_at
    WINDOW page AS (PARTITION BY url ORDER BY published_at)
),
run AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY url, region_ons, quarter, all_chargers ORDER BY number) AS run_id
    FROM release_figures JOIN release USING (path)
)
SELECT url, region_ons, quarter, min(published_at) AS valid_from,
       list(until ORDER BY number)[-1] AS valid_to, all_chargers
FROM run GROUP BY url, region_ons, quarter, all_chargers, run_id
