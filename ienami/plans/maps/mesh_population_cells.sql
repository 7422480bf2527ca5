-- uses: mesh_years, shape_cells
SELECT id AS shape_id, cell_q, cell_r, forecast_year, mesh_code, population
FROM mesh_years LEFT JOIN shape_cells USING (source, id)
