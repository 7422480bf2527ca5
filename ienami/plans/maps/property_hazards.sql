-- uses: property_zone_matches, silver_properties
WITH winners AS (
    SELECT * FROM property_zone_matches
    WHERE layer = 'zoning'
       OR class_code IS NOT NULL AND class_name IS NOT NULL AND (layer <> 'flood' OR scenario = '想定最大規模')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY property_id, layer ORDER BY if(layer = 'zoning', 0, class_code) DESC, polygon_id)
)
SELECT property_id, z.class_code AS zoning_code, z.class_name AS zoning_name, f.class_code AS flood_rank,
       f.class_name AS flood_depth_class, l.class_name AS landslide_hazard_grade,
       coalesce(MAP {'特別警戒区域': 'レッドゾーン', '警戒区域': 'イエローゾーン'}[l.class_name],
                if(f.class_name IS NULL, 'ハザードなし', '浸水想定区域')) AS hazard_type
FROM silver_properties
LEFT JOIN (FROM winners WHERE layer = 'zoning') z USING (property_id)
LEFT JOIN (FROM winners WHERE layer = 'flood') f USING (property_id)
LEFT JOIN (FROM winners WHERE layer = 'landslide') l USING (property_id)
