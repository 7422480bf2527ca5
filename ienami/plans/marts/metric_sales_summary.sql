-- uses: property_hazards, property_sales
SELECT CASE grouping(office_id, contract_month, property_type, area_code, hazard_type)
           WHEN 0 THEN 'all' WHEN 7 THEN 'office_month' WHEN 21 THEN 'area_month' WHEN 27 THEN 'type'
           WHEN 30 THEN 'hazard' ELSE 'total' END AS grain,
       office_id, contract_month, property_type, area_code, hazard_type, count(*) AS n_contracts,
       sum(settled_price)::BIGINT AS total_settled_price, avg(settled_price) AS avg_settled_price,
       sum(discount_amount)::BIGINT AS total_discount_amount, avg(discount_rate) AS avg_discount_rate,
       sum(commission)::BIGINT AS total_commission, avg(commission / settled_price) AS avg_commission_rate
FROM property_sales JOIN property_hazards USING (property_id)
GROUP BY GROUPING SETS ((office_id, contract_month, property_type, area_code, hazard_type),
                        (office_id, contract_month), (area_code, contract_month), (property_type), (hazard_type), ())
