-- uses: property_hazards, property_sales
SELECT contract_month, area_code, hazard_type, count(*) AS n_contracts,
       sum(settled_price)::BIGINT AS total_settled_price, sum(commission)::BIGINT AS total_commission,
       avg(discount_rate) AS avg_discount_rate
FROM property_sales JOIN property_hazards USING (property_id)
GROUP BY ALL
