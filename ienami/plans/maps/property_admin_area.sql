-- uses: merged_admin_areas, shapes_around_properties, silver_properties, usable_shapes
SELECT property_id, admin_code, a.municipality, admin_code = area_code AS same_as_declared
FROM silver_properties
LEFT JOIN (
    SELECT property_id, min(area_code) AS admin_code
    FROM shapes_around_properties JOIN usable_shapes USING (source, id)
    GROUP BY ALL
) USING (property_id)
LEFT JOIN merged_admin_areas a USING (admin_code)
