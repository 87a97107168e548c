-- uses: published_pairs, region_closure
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY vehicles, region_ons) AS place
    FROM published_pairs WHERE chargers >= 0
)
SELECT own.region_ons, own.quarter, own.vehicles, own.chargers, peer.region_ons AS peer_ons,
       peer.vehicles AS peer_vehicles, peer.chargers AS peer_chargers,
       own.chargers - peer.chargers AS charger_lead,
       [own.region_ons, peer.region_ons] IN (
           SELECT unnest([[ancestor_ons, descendant_ons], [descendant_ons, ancestor_ons]])
           FROM region_closure WHERE descendant_ons IS NOT NULL
       ) AS is_nested
FROM (SELECT *, unnest([place - 1, place + 1]) AS beside FROM ordered) own
JOIN ordered peer ON peer.quarter = own.quarter AND peer.place = own.beside
QUALIFY row_number() OVER (
    PARTITION BY own.region_ons, own.quarter ORDER BY abs(own.vehicles - peer.vehicles), peer.place
) = 1
