-- uses: property_hazards, property_sales
SELECT contract_id, property_type, year(contract_date) - built_year AS building_age, settled_price,
       flood_depth_class IS NOT NULL AS in_flood_zone
FROM property_sales JOIN property_hazards USING (property_id)
