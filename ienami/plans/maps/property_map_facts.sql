-- uses: land_price_estimate, mesh_population_cells, property_admin_area, property_cells, property_hazards, property_nearest_station, silver_properties
-- The enriched property table without the representative points of municipalities.
SELECT property_id, lat, lng, zoning_name, flood_depth_class, landslide_hazard_grade, hazard_type, admin_code,
       station_id, station_distance_m, estimated_price, gap_ratio, null_reason,
       (SELECT sum(population)::BIGINT FROM mesh_population_cells m
        WHERE forecast_year = 2025 AND m.cell_q = c.cell_q AND m.cell_r = c.cell_r) AS mesh_population,
       centre_lat AS analyst_mask_lat, centre_lng AS analyst_mask_lng
FROM silver_properties
JOIN property_hazards USING (property_id)
JOIN property_admin_area USING (property_id)
JOIN property_nearest_station USING (property_id)
JOIN land_price_estimate USING (property_id)
JOIN property_cells c USING (property_id)
WHERE cell_level = 8
