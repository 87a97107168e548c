-- uses: published_rates, region_distances
WITH inside AS (
    SELECT ancestor_ons, region_ons, quarter, rate
    FROM published_rates JOIN region_distances ON descendant_ons = region_ons AND distance > 0
),
spread AS (
    SELECT ancestor_ons, quarter, list(rate) AS rates
    FROM inside i
    WHERE NOT EXISTS (FROM inside f WHERE f.ancestor_ons = i.region_ons AND f.quarter = i.quarter)
    GROUP BY ALL
)
SELECT ancestor_ons AS region_ons, quarter, len(rates) AS areas, list_min(rates) AS min_rate,
       list_median(rates) AS median_rate, list_max(rates) AS max_rate,
       list_sum([list_sum([abs(a - b) FOR b IN rates]) FOR a IN rates])
           / nullif(2 * areas * list_sum(rates), 0) AS gini
FROM spread WHERE len(rates) > 1
