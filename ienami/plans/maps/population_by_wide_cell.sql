-- uses: grid_cells, mesh_years
SELECT *, 100e0 * population / nullif(
           max(population) FILTER (forecast_year = 2025) OVER (PARTITION BY cell_q, cell_r), 0) AS population_index
FROM (
    SELECT cell_q, cell_r, forecast_year, count(*) AS n_shapes, sum(population)::BIGINT AS population
    FROM mesh_years JOIN grid_cells USING (lat, lng)
    WHERE cell_level = 6
    GROUP BY ALL
)
