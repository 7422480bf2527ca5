-- uses: property_hazards, silver_inquiries, silver_properties
SELECT property_id, count(*) OVER peers AS n_peers, (DATE '2026-01-05' - listed_at)::INT AS days_on_market,
       hazard_type, if(assessment_price IS NULL, NULL, greatest(listing_price - assessment_price, 0)) AS cut_room,
       (SELECT count(*) FROM silver_inquiries i
        WHERE i.property_id = p.property_id AND inquiry_date >= DATE '2025-10-01') AS n_recent_inquiries
FROM silver_properties p JOIN property_hazards USING (property_id)
WHERE status = '売出中' AND listed_at IS NOT NULL
WINDOW peers AS (PARTITION BY area_code, property_type)
QUALIFY 10 * (rank() OVER (peers ORDER BY listed_at DESC) - 1) >= 9 * n_peers
