-- uses: calendar
WITH series AS (
    SELECT region_ons, first_day, quarter_no, measure, max(n) AS n
    FROM (UNPIVOT charger_counts ON all_chargers, fast_chargers INTO NAME measure VALUE n)
    JOIN calendar USING (quarter) WHERE n >= 0 GROUP BY ALL
)
SELECT region_ons, s.first_day AS quarter, measure, s.n AS reported, p.n AS previous_value,
       f.n AS next_value, (p.n + f.n) / 2 AS suggested
FROM series s JOIN series p USING (region_ons, measure) JOIN series f USING (region_ons, measure)
WHERE p.quarter_no = s.quarter_no - 1 AND f.quarter_no = s.quarter_no + 1
  AND s.n >= 3 * greatest(p.n, f.n) AND s.n >= greatest(p.n, f.n) + 10
