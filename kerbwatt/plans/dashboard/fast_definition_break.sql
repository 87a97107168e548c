WITH usable AS (
    FROM charger_counts WHERE all_chargers > 0 AND fast_chargers BETWEEN 0 AND all_chargers
),
old AS (
    SELECT DISTINCT ON (region_ons) * FROM usable WHERE quarter < DATE '2023-10-01'
    ORDER BY quarter DESC, all_chargers DESC, fast_chargers DESC
),
new AS (
    SELECT DISTINCT ON (region_ons) * FROM usable WHERE quarter >= DATE '2023-10-01'
    ORDER BY quarter, all_chargers DESC, fast_chargers DESC
)
SELECT region_ons, old.quarter AS before_quarter, new.quarter AS after_quarter,
       old.fast_chargers AS fast_before, new.fast_chargers AS fast_after,
       fast_before / old.all_chargers AS share_before, fast_after / new.all_chargers AS share_after,
       share_after - share_before AS share_change
FROM old JOIN new USING (region_ons)
