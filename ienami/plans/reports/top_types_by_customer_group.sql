-- uses: banded_customers, property_sales
SELECT age_band, life_stage,
       (row_number() OVER (PARTITION BY age_band, life_stage ORDER BY count(*) DESC, property_type))::INT AS type_rank,
       property_type, count(*) AS n_contracts
FROM property_sales JOIN banded_customers USING (customer_id)
WHERE property_type IS NOT NULL
GROUP BY age_band, life_stage, property_type
QUALIFY type_rank <= 3
