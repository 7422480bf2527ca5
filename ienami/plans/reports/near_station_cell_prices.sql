-- uses: property_cells, property_sales
SELECT cell_q, cell_r, count(*) AS n_contracts, count(DISTINCT property_id) AS n_properties,
       avg(settled_price) AS avg_settled_price
FROM property_sales JOIN property_cells USING (property_id)
WHERE cell_level = 9 AND walk_minutes <= 5
GROUP BY ALL
