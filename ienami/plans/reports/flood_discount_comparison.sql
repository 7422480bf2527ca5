-- uses: property_hazards, property_sales
SELECT coalesce(flood_rank >= 2, false) AS deep_flood, count(*) AS n_contracts,
       count(DISTINCT property_id) AS n_properties, avg(settled_price) AS avg_settled_price,
       avg(discount_rate) AS avg_discount_rate
FROM property_sales JOIN property_hazards USING (property_id)
GROUP BY ALL
