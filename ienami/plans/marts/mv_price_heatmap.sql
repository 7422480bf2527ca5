-- uses: property_cells, property_sales
SELECT cell_q, cell_r, contract_month AS report_month, property_type, count(*) AS n_contracts,
       avg(settled_price) AS avg_settled_price, centre_lat, centre_lng
FROM property_sales JOIN property_cells USING (property_id)
WHERE cell_level = 8
GROUP BY ALL
