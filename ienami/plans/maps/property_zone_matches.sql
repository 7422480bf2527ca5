-- uses: shapes_around_properties, usable_shapes
SELECT property_id, polygon_id, layer, class_code, class_name, scenario
FROM shapes_around_properties JOIN usable_shapes USING (source, id)
WHERE source = 'zone'
