-- uses: quarterly_chargers
-- Grows a run from every count that does not continue one, and keeps each at its full length.
WITH RECURSIVE run AS (
    SELECT region_ons, first_day AS start_quarter, first_day AS end_quarter, 1 AS quarters,
           chargers AS start_chargers, chargers AS end_chargers, quarter_no
    FROM quarterly_chargers c
    WHERE NOT EXISTS (
        FROM quarterly_chargers p
        WHERE p.region_ons = c.region_ons AND p.quarter_no = c.quarter_no - 1 AND p.chargers >= c.chargers)
    UNION ALL
    SELECT r.region_ons, start_quarter, first_day, quarters + 1, start_chargers, chargers, n.quarter_no
    FROM run r JOIN quarterly_chargers n
      ON n.region_ons = r.region_ons AND n.quarter_no = r.quarter_no + 1 AND chargers <= end_chargers
)
SELECT * EXCLUDE (quarter_no), quarter_no = max(quarter_no) OVER (PARTITION BY region_ons) AS ongoing
FROM run
QUALIFY quarters >= 5 AND quarters = max(quarters) OVER (PARTITION BY region_ons, start_quarter)
