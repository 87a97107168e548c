-- uses: published_rates
SELECT parent_ons, own.region_ons, own.quarter, own.rate, count(*) OVER family AS family_size,
       rank() OVER (family ORDER BY own.rate DESC) AS family_rank,
       median(own.rate) OVER family AS family_median, above.rate AS parent_rate
FROM (SELECT DISTINCT parent_ons, region_ons FROM region_lookup WHERE parent_ons <> region_ons)
JOIN published_rates own USING (region_ons)
LEFT JOIN published_rates above ON above.region_ons = parent_ons AND above.quarter = own.quarter
WINDOW family AS (PARTITION BY parent_ons, own.quarter)
QUALIFY family_size > 1
