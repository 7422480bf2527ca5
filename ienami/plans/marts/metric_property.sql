-- uses: property_hazards, silver_properties
SELECT CASE grouping(property_type, zoning_name)
           WHEN 0 THEN 'all' WHEN 1 THEN 'type' WHEN 2 THEN 'zoning_walk' ELSE 'total' END AS grain,
       property_type, status, zoning_name, walk_band, flood_depth_class, count(*) AS n_properties,
       avg(listing_price) AS avg_listing_price, avg(assessment_price) AS avg_assessment_price,
       avg(DATE '2026-01-05' - listed_at) AS avg_days_on_market
FROM (
    SELECT *, coalesce([m FOR m IN [5, 10, 15] IF walk_minutes <= m][1] || '分以内', '15分超') AS walk_band
    FROM silver_properties JOIN property_hazards USING (property_id)
)
GROUP BY GROUPING SETS ((property_type, status, zoning_name, walk_band, flood_depth_class),
                        (property_type), (zoning_name, walk_band), ())
