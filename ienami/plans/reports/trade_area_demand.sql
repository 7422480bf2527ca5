-- uses: contracts_per_home_cell, grid_cells, mesh_years
WITH things AS (
    SELECT cell_q AS q, cell_r AS r, sold, 0 AS now, 0 AS later FROM contracts_per_home_cell
    UNION ALL
    SELECT cell_q, cell_r, 0, sum(population) FILTER (forecast_year = 2025),
           sum(population) FILTER (forecast_year = 2050)
    FROM mesh_years JOIN grid_cells USING (lat, lng)
    WHERE cell_level = 8
    GROUP BY cell_q, cell_r
)
SELECT cell_q, cell_r, sum(things.sold)::BIGINT AS n_contracts, sum(now)::BIGINT AS population_2025,
       sum(later)::BIGINT AS population_2050, 1e4 * n_contracts / nullif(population_2025, 0) AS contracts_per_10000
FROM contracts_per_home_cell
JOIN things ON q BETWEEN cell_q - 2 AND cell_q + 2 AND abs(r - cell_r) <= 2 AND abs(q - cell_q + r - cell_r) <= 2
GROUP BY cell_q, cell_r
