-- uses: chargers_atomic, region_closure
SELECT ancestor_ons AS region_ons, quarter,
       sum(all_chargers)::BIGINT AS all_chargers, sum(fast_chargers)::BIGINT AS fast_chargers,
       count(*) AS atomic_rows, count(*) - count(all_chargers) AS withheld_rows
FROM chargers_atomic a JOIN region_closure ON descendant_ons = a.region_ons
WHERE quarter IS NOT NULL
GROUP BY ancestor_ons, quarter
