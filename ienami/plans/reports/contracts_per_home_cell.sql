-- uses: property_cells, silver_contracts
SELECT cell_q, cell_r, count(*) FILTER (year(contract_date) = 2025) AS sold
FROM property_cells LEFT JOIN silver_contracts USING (property_id)
WHERE cell_level = 8
GROUP BY ALL
