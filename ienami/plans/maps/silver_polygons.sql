-- uses: shape_measures, usable_shapes
SELECT polygon_id, layer, class_code, class_name, scenario, len(rings)::INT AS n_rings, len(lats)::INT AS n_vertices,
       min_lng, min_lat, max_lng, max_lat, area_m2, perimeter_m
FROM usable_shapes JOIN shape_measures USING (source, id)
WHERE source = 'zone'
