-- uses: published_rates, region_distances
SELECT descendant_ons AS region_ons, quarter, ancestor_ons AS source_ons, distance, rate
FROM region_distances JOIN published_rates r ON r.region_ons = ancestor_ons
QUALIFY row_number() OVER (PARTITION BY descendant_ons, quarter ORDER BY distance, ancestor_ons) = 1
