-- uses: property_hazards, property_sales
SELECT contract_month AS report_month, hazard_type, area_code, count(*) AS n_contracts,
       sum(discount_amount)::BIGINT AS total_discount_amount, avg(discount_rate) AS avg_discount_rate
FROM property_sales JOIN property_hazards USING (property_id)
GROUP BY ALL
