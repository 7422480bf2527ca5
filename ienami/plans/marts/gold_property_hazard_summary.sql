-- uses: property_hazards, property_sales, silver_properties
SELECT area_code, hazard_type, n_properties, avg_days_on_market, count(contract_id) AS n_contracts,
       avg(discount_rate) AS avg_discount_rate
FROM (
    SELECT area_code, hazard_type, count(*) AS n_properties, avg(DATE '2026-01-05' - listed_at) AS avg_days_on_market
    FROM silver_properties JOIN property_hazards USING (property_id)
    WHERE area_code IS NOT NULL
    GROUP BY ALL
) LEFT JOIN (FROM property_sales JOIN property_hazards USING (property_id)) USING (area_code, hazard_type)
GROUP BY ALL
