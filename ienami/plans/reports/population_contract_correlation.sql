-- uses: contracts_per_home_cell, mesh_population_cells
SELECT forecast_year, count(sold) AS n_cells, coalesce(sum(sold), 0)::BIGINT AS n_contracts,
       if(count(DISTINCT people) > 1 AND count(DISTINCT sold) > 1, corr(people, sold), NULL) AS correlation
FROM (SELECT DISTINCT forecast_year FROM mesh_population_cells)
LEFT JOIN (
    SELECT forecast_year, sum(population) AS people, sold
    FROM mesh_population_cells JOIN contracts_per_home_cell USING (cell_q, cell_r)
    WHERE population IS NOT NULL
    GROUP BY forecast_year, cell_q, cell_r, sold
) USING (forecast_year)
GROUP BY forecast_year
