-- uses: grid_cells, silver_properties
SELECT property_id, cell_level, cell_q, cell_r, centre_lat, centre_lng
FROM silver_properties JOIN grid_cells USING (lat, lng)
