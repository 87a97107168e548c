SELECT *,
       CASE WHEN region_ons IS NULL OR quarter IS NULL THEN 'null_key'
            WHEN all_chargers < 0 OR fast_chargers < 0 THEN 'negative'
            WHEN fast_chargers > all_chargers THEN 'fast_exceeds_all'
            WHEN count(DISTINCT [all_chargers, fast_chargers]) OVER same_key > 1 THEN 'conflicting_key'
            WHEN count(*) OVER same_key > 1 THEN 'repeated_key' END AS reason
FROM charger_counts
WINDOW same_key AS (PARTITION BY region_ons, quarter)
QUALIFY reason IS NOT NULL
