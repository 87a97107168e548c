-- uses: release_figures
WITH stated AS (
    SELECT url, region_ons, quarter, list(all_chargers ORDER BY published_at, path) AS n
    FROM release_figures WHERE all_chargers IS NOT NULL GROUP BY ALL
)
SELECT quarter, count(*) AS figures,
       count(*) FILTER (n[-1] > n[1]) AS raised, count(*) FILTER (n[-1] < n[1]) AS lowered,
       CASE WHEN sum(n[1]) > 0 THEN sum(n[-1] - n[1]) / sum(n[1]) END AS net_revision,
       CASE WHEN sum(n[1]) > 0 THEN sum(abs(n[-1] - n[1])) / sum(n[1]) END AS gross_revision
FROM stated WHERE len(n) > 1 GROUP BY quarter
