-- uses: property_sales, silver_market_index
SELECT contract_month AS report_month, area_code, property_type, count(*) AS n_contracts,
       avg(settled_price) AS avg_settled_price, sum(discount_amount)::BIGINT AS total_discount_amount,
       avg(discount_rate) AS avg_discount_rate, price_index, land_index, fixed_rate, construction_index
FROM property_sales
LEFT JOIN (SELECT *, index_month AS contract_month FROM silver_market_index)
    USING (contract_month, area_code, property_type)
WHERE area_code IS NOT NULL AND property_type IS NOT NULL
GROUP BY ALL
