-- uses: silver_polygons, touching_zones
SELECT a_id AS zoning_id, b_id AS hazard_id, h.layer AS hazard_layer, h.class_code AS hazard_class_code,
       z.class_name AS zoning_name
FROM touching_zones JOIN silver_polygons z ON z.polygon_id = a_id JOIN silver_polygons h ON h.polygon_id = b_id
WHERE z.layer = 'zoning' AND h.layer IN ('flood', 'landslide')
